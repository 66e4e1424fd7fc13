"""One function per query: ``(spark, root) -> DataFrame``.

``root`` is a folder holding the raw tables as ``<table>.parquet``.  Each job
reads them, builds its plan and returns the lazy result; jobs that write
outputs put them under :func:`channelscope.session.job_output_dir`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelscope.operators import aggregates, approx, cleaning, growth, quality, rankings, trends, values
from channelscope.plans import ingest, report, roles, runs, warehouse
from channelscope.session import job_output_dir
from channelscope.sources import csv_io, headers
from channelscope.sources.exports import Exports
from channelscope.sources.tables import LINE_TABLES, REPORTS, SCHEMAS, ExportTables
from channelscope.streaming import exports_stream


def _exports(spark: SparkSession, root: str) -> Exports:
    return Exports.read(spark, root)


# --------------------------------------------------------- aggregations ----

def traffic_totals(spark: SparkSession, root: str) -> DataFrame:
    """Views per channel and traffic source, NULL shown as Unknown."""
    return aggregates.traffic_totals(_exports(spark, root))


def audience_totals(spark: SparkSession, root: str) -> DataFrame:
    """Views per channel and audience type, the NULL audience kept."""
    return aggregates.audience_totals(_exports(spark, root))


def daily_views(spark: SparkSession, root: str) -> DataFrame:
    """Views per channel and day from the daily export."""
    return aggregates.daily_views(_exports(spark, root))


def daily_subs_gained(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers gained per channel and day."""
    return aggregates.daily_subs_gained(_exports(spark, root))


def video_daily_views(spark: SparkSession, root: str) -> DataFrame:
    """Daily playlist views per channel and video."""
    return aggregates.video_daily_views(_exports(spark, root))


def global_country_totals(spark: SparkSession, root: str) -> DataFrame:
    """Views per country across all channels, with English names."""
    return aggregates.global_country_totals(_exports(spark, root))


def kpi_video_count(spark: SparkSession, root: str) -> DataFrame:
    """Distinct videos per channel."""
    return aggregates.kpi_video_count(_exports(spark, root))


def kpi_totals(spark: SparkSession, root: str) -> DataFrame:
    """Content views, likes and subscriber gains per channel."""
    return aggregates.kpi_totals(_exports(spark, root))


def kpi_avg_duration(spark: SparkSession, root: str) -> DataFrame:
    """Average view duration per channel."""
    return aggregates.kpi_avg_duration(_exports(spark, root))


def kpi_subscribed_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of views from subscribed viewers per channel."""
    return aggregates.kpi_subscribed_share(_exports(spark, root))


def legacy_subscribed_share(spark: SparkSession, root: str) -> DataFrame:
    """Subscribed share under the original KPI rule."""
    return aggregates.legacy_subscribed_share(_exports(spark, root))


def kpi_table(spark: SparkSession, root: str) -> DataFrame:
    """One KPI row per channel, written as headed CSV for reports."""
    out = job_output_dir(spark, "kpi_table", root)
    table = aggregates.kpi_table(_exports(spark, root))
    csv_io.write_csv(table, out)
    return csv_io.read_csv_typed(spark, out, ", ".join(f"{name} {kind}" for name, kind in table.dtypes))


def subscriber_split(spark: SparkSession, root: str) -> DataFrame:
    """Subscribed and other views per channel with shares."""
    return aggregates.subscriber_split(_exports(spark, root))


def daily_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Daily views against audience views per channel and day."""
    return aggregates.daily_reconcile(_exports(spark, root))


def group_summary(spark: SparkSession, root: str) -> DataFrame:
    """Audience summary per channel, written as headed CSV for reports."""
    out = job_output_dir(spark, "group_summary", root)
    summary = aggregates.audience_summary(_exports(spark, root))
    csv_io.write_csv(summary, out)
    return csv_io.read_csv_typed(spark, out, "channel_id bigint, audience_type string, views bigint").orderBy(
        "channel_id", F.desc_nulls_last("views"), "audience_type"
    )


def csv_sink(spark: SparkSession, root: str) -> DataFrame:
    """Audience totals written as headed CSV, replacing earlier output, and
    read back as text."""
    out = job_output_dir(spark, "csv_sink", root)
    csv_io.write_csv(aggregates.audience_totals(_exports(spark, root)), out)
    return csv_io.read_csv_text(spark, out)


def csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Current geography values as a CSV reader loads them, Namibia kept."""
    return csv_io.csv_scan(_exports(spark, root))


# ------------------------------------------------------------- rankings ----

def top_video_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, the ten content lines with the most views."""
    return rankings.top_video_rows(_exports(spark, root))


def top_titles(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, the ten titles with the most playlist views."""
    return rankings.top_titles(_exports(spark, root))


def top_videos(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, the top ten titles, acronym-fixed, leader flagged."""
    return rankings.top_videos(_exports(spark, root))


def top_countries(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, the ten countries with the most views."""
    return rankings.top_countries(_exports(spark, root))


def top_country_share(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, the top ten countries named, with shares and leader."""
    return rankings.top_country_share(_exports(spark, root))


def traffic_share(spark: SparkSession, root: str) -> DataFrame:
    """Traffic source shares per channel with the leader flagged."""
    return rankings.traffic_share(_exports(spark, root))


def flag_leader(spark: SparkSession, root: str) -> DataFrame:
    """Country views per channel with the leading country flagged."""
    return rankings.flag_leader(_exports(spark, root))


def peak_day(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, the day with the most daily views."""
    return rankings.peak_day(_exports(spark, root))


def approx_top_countries(spark: SparkSession, root: str) -> DataFrame:
    """The ten heaviest countries by views across all channels."""
    return approx.top_countries(_exports(spark, root))


def approx_video_count(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct videos per channel."""
    return approx.video_count(_exports(spark, root))


# --------------------------------------------------------------- trends ----

def views_moving_average(spark: SparkSession, root: str) -> DataFrame:
    """Seven-row moving average of daily views per channel."""
    return trends.views_moving_average(_exports(spark, root))


def format_thousands(spark: SparkSession, root: str) -> DataFrame:
    """Display text of every moving-average value."""
    return trends.format_thousands(_exports(spark, root))


def date_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Days missing inside each channel's daily series."""
    return trends.date_gaps(_exports(spark, root))


def channel_views_ranking(spark: SparkSession, root: str) -> DataFrame:
    """All channels ranked by total content views."""
    return trends.channel_views_ranking(_exports(spark, root))


# -------------------------------------------------------- value functions --

def country_names(spark: SparkSession, root: str) -> DataFrame:
    """English names of the country codes seen in geography exports."""
    return values.country_names(ExportTables.read(spark, root))


def normalize_key(spark: SparkSession, root: str) -> DataFrame:
    """Comparison keys of the traffic source labels."""
    return values.normalize_keys(ExportTables.read(spark, root))


def fix_acronym(spark: SparkSession, root: str) -> DataFrame:
    """Video titles with the word Ai written AI."""
    return values.fixed_acronyms(ExportTables.read(spark, root))


def short_title(spark: SparkSession, root: str) -> DataFrame:
    """Video titles shortened to the text after the first colon."""
    return values.short_titles(ExportTables.read(spark, root))


def label_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Labels shown for missing sources, video ids and titles."""
    return values.null_labels(ExportTables.read(spark, root))


def cast_measure(spark: SparkSession, root: str) -> DataFrame:
    """View texts read as integer and real measures."""
    return values.measure_casts(ExportTables.read(spark, root))


def is_subscribed(spark: SparkSession, root: str) -> DataFrame:
    """Whether each audience label means subscribed viewers."""
    return values.subscribed_flags(ExportTables.read(spark, root))


# ------------------------------------------------------ sources, headers ----

def export_headers(spark: SparkSession, root: str) -> DataFrame:
    """Every export file's header split into ordered column names."""
    return headers.export_headers(ExportTables.read(spark, root).export_files)


def rename_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Export headers with alias names renamed to standard names."""
    return headers.rename_aliases(ExportTables.read(spark, root).export_files)


def rename_claiming(spark: SparkSession, root: str) -> DataFrame:
    """Export headers after the warehouse renames."""
    return headers.rename_claiming(ExportTables.read(spark, root).export_files)


def conform_fuzzy(spark: SparkSession, root: str) -> DataFrame:
    """Traffic and geography roles bound to header columns of current files."""
    return headers.conform_fuzzy(_exports(spark, root))


def conform_roles(spark: SparkSession, root: str) -> DataFrame:
    """Write the conformed datasets and return the audit of their thirteen roles."""
    return roles.write_conformed(_exports(spark, root), job_output_dir(spark, "conform_roles", root))


def header_drift(spark: SparkSession, root: str) -> DataFrame:
    """Current files per report and exact header."""
    return headers.header_drift(_exports(spark, root))


def export_folder_match(spark: SparkSession, root: str) -> DataFrame:
    """The chosen export folder per channel and report."""
    return _exports(spark, root).chosen_folders


def latest_export_scan(spark: SparkSession, root: str) -> DataFrame:
    """The newest file of every export folder."""
    return _exports(spark, root).latest_files


def tag_source(spark: SparkSession, root: str) -> DataFrame:
    """Every current export line tagged with its folder."""
    return ingest.tag_source(_exports(spark, root))


def optional_scan(spark: SparkSession, root: str) -> DataFrame:
    """Presence and data-line counts of each channel's five datasets."""
    return ingest.optional_scan(Exports(ExportTables.read_optional(spark, root)))


# -------------------------------------------------------- cleaning steps ----

def coerce_types(spark: SparkSession, root: str) -> DataFrame:
    """Current content lines cast to the warehouse types."""
    return cleaning.coerce_content(_exports(spark, root))


def conform_columns(spark: SparkSession, root: str) -> DataFrame:
    """Daily lines projected onto the declared warehouse columns."""
    return cleaning.conform_daily_columns(_exports(spark, root))


def clean_dates(spark: SparkSession, root: str) -> DataFrame:
    """Current daily lines whose date reads in ISO format."""
    return cleaning.clean_dates(_exports(spark, root))


def parse_dates_iso_first(spark: SparkSession, root: str) -> DataFrame:
    """The date format each current daily file settles on, with counts."""
    return cleaning.parse_dates_iso_first(_exports(spark, root))


def zero_fill(spark: SparkSession, root: str) -> DataFrame:
    """Daily subscriber gains with unreadable values as zero."""
    return cleaning.zero_fill(_exports(spark, root))


def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    """Daily lines with both a date and views."""
    return cleaning.drop_incomplete(_exports(spark, root))


# ------------------------------------------------------------- quality ----

def quarantine_lines(spark: SparkSession, root: str) -> DataFrame:
    """Current lines set aside for an unreadable date or measure, written to
    their own table; the passing lines are written beside it, unchanged."""
    path = job_output_dir(spark, "quarantine_lines", root)
    quality.write_checked_lines(_exports(spark, root), path)
    return quality.written_quarantine(spark, path)


def duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Export lines loaded more than once."""
    return quality.duplicate_lines(_exports(spark, root))


def late_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines dated outside the range their file name declares."""
    return quality.late_lines(_exports(spark, root))


def snapshot_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Days an older daily snapshot reports differently from the current one."""
    return quality.snapshot_revisions(_exports(spark, root))


def export_freshness(spark: SparkSession, root: str) -> DataFrame:
    """How recent each current export is and the last day it covers."""
    return quality.export_freshness(_exports(spark, root))


# ------------------------------------------------------------ warehouse ----

def _warehouse_db(spark: SparkSession, root: str, job: str) -> tuple[str, str]:
    location = job_output_dir(spark, job, root)
    digest = location.rstrip("/").split("/")[-2]
    return f"channelscope_{job}_{digest}", location


def _conformed(report: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return warehouse.conformed_table(_exports(spark, root), report)

    job.__name__ = f"warehouse_{report}"
    job.__doc__ = f"Conformed {report} table: one typed row per current data line."
    return job


warehouse_content = _conformed("content")
warehouse_traffic = _conformed("traffic")
warehouse_geography = _conformed("geography")
warehouse_subscriptions = _conformed("subscriptions")
warehouse_dates = _conformed("dates")


def warehouse_build(spark: SparkSession, root: str) -> DataFrame:
    """Build the five typed tables, replacing any earlier build."""
    database, location = _warehouse_db(spark, root, "warehouse_build")
    return warehouse.warehouse_build(_exports(spark, root), spark, database, location)


def table_reload(spark: SparkSession, root: str) -> DataFrame:
    """Reload the five tables from freshly written processed datasets by
    column name."""
    ex = _exports(spark, root)
    processed_dir = job_output_dir(spark, "table_reload_processed", root)
    for report in REPORTS:
        # The processed files carry the warehouse columns in reverse order,
        # so loading by position would put values in the wrong columns.
        df = warehouse.conformed_table(ex, report)
        df.select(*reversed(df.columns)).write.mode("overwrite").parquet(f"{processed_dir}/{report}")
    processed = {r: spark.read.parquet(f"{processed_dir}/{r}") for r in REPORTS}
    database, location = _warehouse_db(spark, root, "table_reload")
    return warehouse.table_reload(spark, database, location, processed)


def warehouse_merge(spark: SparkSession, root: str) -> DataFrame:
    """Daily geography table after merging every file in modification order."""
    return warehouse.warehouse_merge(_exports(spark, root))


# Channels whose traffic comes from few sources, as an example of a caller's query.
FEW_SOURCES = """
    SELECT channel_id, count(DISTINCT traffic_source) AS sources, sum(views) AS views
    FROM traffic GROUP BY channel_id HAVING count(DISTINCT traffic_source) <= :most
"""


def warehouse_sql(
    spark: SparkSession, root: str, query: str = FEW_SOURCES, values: dict | None = None
) -> DataFrame:
    """Build the warehouse and run ``query`` over it with ``values`` for its named
    parameters.  Per row of the result: ``part`` (``result``) and the row as JSON;
    further rows (part ``table``) list the tables that queries can name."""
    database, location = _warehouse_db(spark, root, "warehouse_sql")
    warehouse.warehouse_build(_exports(spark, root), spark, database, location)
    if values is None and query == FEW_SOURCES:
        values = {"most": 3}
    found = warehouse.warehouse_sql(spark, database, query, values)
    result = found.select(F.lit("result").alias("part"), F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row"))
    tables = warehouse.list_tables(spark, database).select(
        F.lit("table").alias("part"), F.to_json(F.struct(F.col("tableName").alias("table_name"))).alias("row")
    )
    return result.union(tables)


def sql_report(spark: SparkSession, root: str) -> DataFrame:
    """Build the warehouse, then run the five saved analysis queries."""
    database, location = _warehouse_db(spark, root, "sql_report")
    warehouse.warehouse_build(_exports(spark, root), spark, database, location)
    return warehouse.sql_report(spark, database)


# --------------------------------------------------------------- ingest ----

def ingest_exports(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the newest exports into processed datasets; status per
    channel and report."""
    out = job_output_dir(spark, "ingest_exports", root)
    return ingest.ingest_exports(_exports(spark, root), out)


def standardize_exports(spark: SparkSession, root: str) -> DataFrame:
    """Write all five processed datasets, then standardize the daily one."""
    ex = _exports(spark, root)
    out = job_output_dir(spark, "standardize_exports", root)
    headers.rename_aliases(ex.export_files).write.mode("overwrite").parquet(f"{out}/headers")
    ingest.raise_failed(ingest.write_processed(ex, out))
    ingest.standardize_exports(ex).write.mode("overwrite").parquet(f"{out}/dates")
    return spark.read.parquet(f"{out}/dates")


# -------------------------------------------------------------- reports ----

def kpi_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each channel's KPI row as ordered text lines."""
    return report.kpi_lines(aggregates.kpi_table(_exports(spark, root)))


def headlines(spark: SparkSession, root: str) -> DataFrame:
    """Five takeaway sentences per channel."""
    return report.headlines(_exports(spark, root))


def channel_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """One scorecard row per channel."""
    return report.channel_scorecard(_exports(spark, root))


def data_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Every column of each present dataset with an inferred type."""
    return report.data_dictionary(_exports(spark, root))


def channel_report(spark: SparkSession, root: str) -> DataFrame:
    """Whole analysis run: writes KPI table, chart data, summary and
    dictionary, and returns each channel's report lines."""
    out = job_output_dir(spark, "channel_report", root)
    ex = Exports(ExportTables.read_optional(spark, root), keep_lines=True)
    try:
        return runs.channel_report(ex, spark, out)
    finally:
        ex.release()


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Ingest, rebuild the warehouse and regenerate every report."""
    out = job_output_dir(spark, "full_refresh", root)
    database = "channelscope_full_refresh_" + out.rstrip("/").split("/")[-2]
    ex = Exports(ExportTables.read(spark, root), keep_lines=True)
    try:
        return runs.full_refresh(ex, spark, out, database)
    finally:
        ex.release()


# ------------------------------------------------------------ streaming ----

def _stream_inputs(spark: SparkSession, root: str, reports: tuple[str, ...]):
    def stream(name: str) -> DataFrame:
        return exports_stream.table_stream(spark, root, name, SCHEMAS[name])

    return stream("export_files"), {r: stream(LINE_TABLES[r]) for r in reports}


def traffic_totals_stream(spark: SparkSession, root: str) -> DataFrame:
    """Traffic totals kept up to date from streams of files and lines; runs
    the streams until the available input is consumed, then reads the view."""
    state = exports_stream.ExportStreamState(spark, job_output_dir(spark, "traffic_totals_stream", root))
    files, lines = _stream_inputs(spark, root, ("traffic",))
    exports_stream.run_to_end(state.start(files, lines))
    return state.traffic_totals()


def daily_views_stream(spark: SparkSession, root: str) -> DataFrame:
    """Daily views per channel maintained from streams of files and lines."""
    state = exports_stream.ExportStreamState(spark, job_output_dir(spark, "daily_views_stream", root))
    files, lines = _stream_inputs(spark, root, ("dates",))
    exports_stream.run_to_end(state.start(files, lines))
    return state.daily_views()


def ingest_exports_stream(spark: SparkSession, root: str) -> DataFrame:
    """The export ingest fed by streams: lines land per batch, then the
    processed datasets and statuses are rebuilt from the landed rows."""
    out = job_output_dir(spark, "ingest_exports_stream", root)
    state = exports_stream.ExportStreamState(spark, f"{out}/state")
    files, lines = _stream_inputs(spark, root, REPORTS)
    exports_stream.run_to_end(state.start(files, lines, land_lines=True))
    counted = {r: state.formats(r).select("file_id", "lines", "data_lines") for r in REPORTS}
    return ingest.ingest_exports(Exports(state.landed_tables()), f"{out}/processed", counted=counted)


def weekly_growth(spark: SparkSession, root: str) -> DataFrame:
    """Weekly views per channel with the change from the week before."""
    return trends.weekly_growth(_exports(spark, root))


# --------------------------------------------------------------- growth ----

def growth_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Latest change in views per channel by source, country, title and audience."""
    return growth.growth_drivers(_exports(spark, root))


def monthly_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Views, watch time and engagement per channel and month."""
    return growth.monthly_engagement(_exports(spark, root))


def subs_growth(spark: SparkSession, root: str) -> DataFrame:
    """Subscriber gains per channel and week with the change from the week before."""
    return growth.subs_growth(_exports(spark, root))


def video_lifetime(spark: SparkSession, root: str) -> DataFrame:
    """First and last day, lines and playlist views per video."""
    return growth.video_lifetime(_exports(spark, root))


def episode_launches(spark: SparkSession, root: str) -> DataFrame:
    """Playlist views of each video in its first 7 and 28 days."""
    return growth.episode_launches(_exports(spark, root))


def title_words(spark: SparkSession, root: str) -> DataFrame:
    """Videos and playlist views per word of each channel's titles."""
    return growth.title_words(_exports(spark, root))


def source_mix_drift(spark: SparkSession, root: str) -> DataFrame:
    """How traffic shares move between snapshots of a channel's traffic folder."""
    return growth.source_mix_drift(_exports(spark, root))
