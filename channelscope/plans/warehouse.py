"""The five typed warehouse tables, their builds, reloads and merges.

Each table holds one typed row per data line of the current exports.  Builds
write Parquet tables in a caller-named database whose location is a shared
folder; every write replaces the earlier contents, so a rerun after a stop
leaves the same tables as one uninterrupted run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from channelscope.functions.readings import count_reading, decimal_reading
from channelscope.sources.exports import Exports, join_files
from channelscope.sources.tables import REPORTS

# Lines that one task of a merge sums up, on average.
LINES_PER_PART = 250_000

# Warehouse table of each report.
TABLE_NAMES = {
    "content": "content",
    "traffic": "traffic",
    "geography": "geography",
    "subscriptions": "subscriptions",
    "dates": "dates",
}

# Declared columns of each warehouse table.
TABLE_SCHEMAS = {
    "content": "channel_id bigint, video_id string, title string, views bigint, likes bigint, "
               "avg_view_duration double",
    "traffic": "channel_id bigint, traffic_source string, views bigint",
    "geography": "channel_id bigint, country string, views bigint",
    "subscriptions": "channel_id bigint, audience_type string, views bigint",
    "dates": "channel_id bigint, date date, views bigint, subs_gained double",
}


def conformed_table(ex: Exports, report: str) -> DataFrame:
    """Typed warehouse rows of ``report``: one per data line, repeats kept."""
    lines = ex.data_lines(report)
    if report == "content":
        return lines.select(
            "channel_id",
            F.col("content").alias("video_id"),
            F.col("video_title").alias("title"),
            count_reading("views_from_playlist").alias("views"),
            count_reading("likes").alias("likes"),
            decimal_reading("duration").alias("avg_view_duration"),
        )
    if report == "traffic":
        return lines.select("channel_id", "traffic_source", count_reading("views").alias("views"))
    if report == "geography":
        return lines.select("channel_id", F.col("geography").alias("country"), count_reading("views").alias("views"))
    if report == "subscriptions":
        return lines.select(
            "channel_id", F.col("subscription_status").alias("audience_type"), count_reading("views").alias("views")
        )
    if report == "dates":
        return lines.select(
            "channel_id", "date", count_reading("views").alias("views"),
            decimal_reading("subscribers_gained").alias("subs_gained"),
        )
    raise ValueError(f"unknown report {report!r}")


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def warehouse_build(ex: Exports, spark: SparkSession, database: str, location: str) -> DataFrame:
    """Write the five typed tables into ``database``, replacing earlier
    contents; a report without current lines gets an empty typed table.
    Returns ``table_name, rows`` after the build.

    Tables are Parquet folders under ``location`` registered by path, so a
    later session (or a rerun after a stop) finds and replaces the same data.
    """
    ensure_database(spark, database, location)
    for report in REPORTS:
        table = TABLE_NAMES[report]
        path = f"{location}/{table}"
        conformed_table(ex, report).write.mode("overwrite").parquet(path)
        name = f"`{database}`.`{table}`"
        # The name may still point at an earlier build's folder.
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    return table_counts(spark, database)


def table_counts(spark: SparkSession, database: str) -> DataFrame:
    """``table_name, rows`` of the five tables in ``database``."""
    parts = [
        f"SELECT '{TABLE_NAMES[r]}' AS table_name, count(*) AS rows FROM `{database}`.`{TABLE_NAMES[r]}`"
        for r in REPORTS
    ]
    return spark.sql(" UNION ALL ".join(parts))


def table_reload(spark: SparkSession, database: str, location: str, processed: dict[str, DataFrame]) -> DataFrame:
    """Create the five typed tables when absent, then replace their contents
    with the processed datasets, loaded by column name.  Existing tables keep
    their definition, properties included.

    ``processed`` maps each report to a DataFrame whose columns include the
    table's declared columns, in any order.
    """
    ensure_database(spark, database, location)
    for report in REPORTS:
        table = TABLE_NAMES[report]
        name = f"`{database}`.`{table}`"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({TABLE_SCHEMAS[report]}) USING parquet "
            f"LOCATION '{location}/{table}'"
        )
        columns = spark.table(name).columns
        # INSERT OVERWRITE empties the table and loads it in one commit; the
        # select puts the processed columns in the table's order by name.
        processed[report].select(*columns).write.insertInto(name, overwrite=True)
    return table_counts(spark, database)


def warehouse_sql(spark: SparkSession, database: str, query: str, values: dict | None = None) -> DataFrame:
    """Run a caller's SQL over the tables of ``database``, named as they are there.

    ``values`` fill the query's named parameters (``:name``), so that texts from
    outside never become SQL.  The session's own database is the same afterwards.
    """
    before = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        return spark.sql(query, args=values)
    finally:
        spark.catalog.setCurrentDatabase(before)


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    return spark.sql(f"SHOW TABLES IN `{database}`")


# The five saved analysis queries, restated per channel.
SAVED_QUERIES = {
    "top_video_rows": """
        SELECT channel_id, rank, video_id AS label, CAST(views AS DOUBLE) AS value FROM (
          SELECT channel_id, COALESCE(video_id, '') AS video_id, COALESCE(title, '') AS title, views,
                 row_number() OVER (PARTITION BY channel_id
                                    ORDER BY views DESC NULLS LAST, COALESCE(video_id, ''), COALESCE(title, '')) AS rank
          FROM content) WHERE rank <= 10""",
    "traffic_totals": """
        SELECT channel_id, CAST(row_number() OVER (PARTITION BY channel_id
                                                   ORDER BY total_views DESC NULLS LAST, traffic_source) AS INT) AS rank,
               traffic_source AS label, CAST(total_views AS DOUBLE) AS value
        FROM (SELECT channel_id, COALESCE(traffic_source, 'Unknown') AS traffic_source, SUM(views) AS total_views
              FROM traffic GROUP BY channel_id, traffic_source)""",
    "top_countries": """
        SELECT channel_id, rank, label, value FROM (
          SELECT channel_id, COALESCE(country, 'Unknown') AS label, CAST(SUM(views) AS DOUBLE) AS value,
                 row_number() OVER (PARTITION BY channel_id
                                    ORDER BY SUM(views) DESC NULLS LAST, country ASC NULLS LAST) AS rank
          FROM geography GROUP BY channel_id, country) WHERE rank <= 10""",
    "daily_subs_gained": """
        SELECT channel_id, CAST(row_number() OVER (PARTITION BY channel_id ORDER BY date) AS INT) AS rank,
               CAST(date AS STRING) AS label, subs_gained AS value
        FROM (SELECT channel_id, date, SUM(subs_gained) AS subs_gained FROM dates GROUP BY channel_id, date)""",
    "audience_totals": """
        SELECT channel_id, CAST(row_number() OVER (PARTITION BY channel_id
                                                   ORDER BY views DESC NULLS LAST, audience_type) AS INT) AS rank,
               audience_type AS label, CAST(views AS DOUBLE) AS value
        FROM (SELECT channel_id, audience_type, SUM(views) AS views FROM subscriptions
              GROUP BY channel_id, audience_type)""",
}


def sql_report(spark: SparkSession, database: str) -> DataFrame:
    """Run the five saved analysis queries over the warehouse in ``database``
    and stack their rows: ``query, channel_id, rank, label, value``."""
    frames = [
        warehouse_sql(spark, database, text).select(F.lit(name).alias("query"), "channel_id",
                               F.col("rank").cast("int").alias("rank"), "label", "value")
        for name, text in SAVED_QUERIES.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def merge_daily_geography(table: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert one batch of geography files into the daily table.

    ``batch`` holds per-key sums of files: ``channel_id, date, country,
    views, file_id, file_order`` (``file_order`` a sortable struct of the
    file's modification time, name and id).  Per key the row of the newest
    file wins, whether it is stored or in the batch; keys the batch lacks keep
    their row.  Because the newer row always wins, merging a file again, or
    merging files out of order, changes nothing.
    """
    keys = ["channel_id", "date", "country"]
    rows = batch if table is None else table.unionByName(batch)
    newest = [F.max_by(x, "file_order").alias(x) for x in ("views", "file_id")]
    return rows.groupBy(*keys).agg(*newest, F.max("file_order").alias("file_order"))


def geography_file_sums(ex: Exports, ranked: bool = False) -> DataFrame:
    """Per file of each chosen geography folder and key (channel, day, exact
    country text, NULL a value of its own): summed views and the file's order.

    ``ranked`` files have their rank in the folder as ``file_order``, a number that
    takes less memory than the struct but only orders the files of this call.
    """
    chosen = ex.chosen_folders.where(F.col("report") == "geography").select(
        F.col("channel_id").alias("folder_channel"), "folder"
    )
    order = F.struct("modified_at", "file_name", "file_id")
    if ranked:
        order = F.rank().over(Window.partitionBy("folder").orderBy("modified_at", "file_name", "file_id"))
    files = ex.export_files.select("file_id", "folder", "modified_at", "file_name").join(chosen, "folder").select(
        "file_id", F.col("folder_channel").alias("channel_id"), order.alias("file_order")
    )
    lines = ex.all_read_lines("geography").where(F.col("date").isNotNull()).drop("channel_id")
    keyed = join_files(lines, files, ex.few_files).select(
        "channel_id", "date", F.col("geography").alias("country"), "file_id", "file_order",
        count_reading("views").alias("views"),
    )
    # As many parts as the lines need, so that a task's memory doesn't grow with them.
    parts = ex.tables.line_table("geography").count() // LINES_PER_PART + 1
    return (
        keyed.repartition(parts, "channel_id", "date", "country")
        .groupBy("channel_id", "date", "country", "file_id", "file_order")
        .agg(F.sum("views").alias("views"))
    )


def warehouse_merge(ex: Exports) -> DataFrame:
    """The daily geography table after merging every file of each chosen
    geography folder in modification order.

    Merging in order and letting the newest file holding a key win is the
    same as keeping, per key, the row of the newest such file; that is one
    aggregation, so the whole history merges in a single pass.
    """
    merged = merge_daily_geography(None, geography_file_sums(ex, ranked=True))
    return merged.select("channel_id", "date", "country", "views", "file_id")
