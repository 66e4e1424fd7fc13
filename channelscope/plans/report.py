"""Report assembly: KPI lines, headline sentences, scorecards, the data
dictionary and the whole per-channel report run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelscope.functions.formatting import percent, report_date, shortest_double_text, with_separators
from channelscope.functions.labels import short_title
from channelscope.functions.readings import DECIMAL_PATTERN, strip_space
from channelscope.operators import aggregates, rankings
from channelscope.sources.exports import Exports
from channelscope.sources.tables import REPORTS

# KPI columns in report order, with whether they print as integers.
KPI_COLUMNS = (
    ("total_videos", True),
    ("total_views", True),
    ("total_likes", True),
    ("avg_view_duration_sec", False),
    ("subs_total_gain", False),
    ("subscribed_view_share", False),
)

# Headline kinds in report order.
INSIGHTS = ("top_video", "traffic", "country", "peak", "subscribers")


def kpi_lines(kpis: DataFrame) -> DataFrame:
    """Six ``name: value`` lines per KPI row, in report order.  Integers print
    as digits; doubles as the shortest text that reads back (NULL: ``nan``)."""
    texts = []
    for pos, (name, is_int) in enumerate(KPI_COLUMNS, start=1):
        value = F.col(name).cast("string") if is_int else shortest_double_text(name)
        texts.append(F.struct(F.lit(pos).alias("position"), F.concat(F.lit(f"{name}: "), value).alias("line")))
    return kpis.select("channel_id", F.explode(F.array(*texts)).alias("k")).select(
        "channel_id", "k.position", "k.line"
    )


def _source_leaders(ex: Exports) -> DataFrame:
    """Per channel: the traffic source with the most views (ties: smallest
    text) and its share of the channel's views."""
    sums = rankings._label_views(ex, "traffic", "traffic_source", "traffic_source")
    best = F.min(F.struct((-F.col("views")).alias("neg"), F.col("traffic_source").alias("src"),
                          F.col("views").alias("views")))
    stats = sums.groupBy("channel_id").agg(best.alias("b"), F.sum("views").alias("t"))
    denom = F.when(F.col("t") == 0, F.lit(1)).otherwise(F.col("t"))
    return stats.select("channel_id", F.col("b.src").alias("top_source"), (F.col("b.views") / denom).alias("share"))


def headlines(ex: Exports) -> DataFrame:
    """Up to five takeaway sentences per channel, one per input that exists."""
    top = rankings.top_videos(ex).where(F.col("rank") == 1).select(
        "channel_id",
        F.lit("top_video").alias("insight"),
        F.concat(short_title("title"), F.lit(" leads playlist-sourced views")).alias("headline"),
    )
    traffic = _source_leaders(ex).select(
        "channel_id",
        F.lit("traffic").alias("insight"),
        F.concat("top_source", F.lit(" traffic drives "), percent("share"), F.lit("% of views")).alias("headline"),
    )
    country = rankings.top_country_share(ex).where(F.col("rank") == 1).select(
        "channel_id",
        F.lit("country").alias("insight"),
        F.concat("country_name", F.lit(" accounts for "), percent("share"),
                 F.lit("% of attributable views")).alias("headline"),
    )
    peak = rankings.peak_day(ex).select(
        "channel_id",
        F.lit("peak").alias("insight"),
        F.concat(F.lit("Daily views peaked at "), with_separators("views"), F.lit(" on "),
                 report_date("date")).alias("headline"),
    )
    split = aggregates.subscriber_split(ex).select(
        "channel_id",
        F.lit("subscribers").alias("insight"),
        F.concat(F.lit("Subscribers contribute "), percent("subscribed_share"),
                 F.lit("% of views — non-subs drive "), percent(F.lit(1.0) - F.col("subscribed_share")),
                 F.lit("%")).alias("headline"),
    )
    return reduce(lambda a, b: a.unionByName(b), [top, traffic, country, peak, split])


def channel_report_lines(ex: Exports, kpis: DataFrame | None = None, heads: DataFrame | None = None) -> DataFrame:
    """The text report of every channel as ``channel_id, section, position,
    line``: six KPI lines, then the headlines that exist, numbered from 1."""
    kpis = aggregates.kpi_table(ex) if kpis is None else kpis
    heads = headlines(ex) if heads is None else heads
    kpi_part = kpi_lines(kpis).select("channel_id", F.lit("kpi").alias("section"), "position", "line")
    order = F.array_position(F.array(*[F.lit(i) for i in INSIGHTS]), F.col("insight"))
    w = Window.partitionBy("channel_id").orderBy(order)
    head_part = heads.select(
        "channel_id",
        F.lit("headline").alias("section"),
        F.row_number().over(w).cast("int").alias("position"),
        F.col("headline").alias("line"),
    )
    return kpi_part.unionByName(head_part)


def channel_scorecard(ex: Exports) -> DataFrame:
    """One row per channel: identity, views, subscribed share, leading source
    and country, and peak day."""
    kpis = aggregates.kpi_table(ex).select("channel_id", "total_views", "subscribed_view_share")
    source = _source_leaders(ex).select("channel_id", "top_source")
    country = rankings.top_country_share(ex).where(F.col("rank") == 1).select(
        "channel_id", F.col("country").alias("top_country")
    )
    peak = rankings.peak_day(ex).select(
        "channel_id", F.col("date").alias("peak_date"), F.col("views").alias("peak_views")
    )
    out = (
        ex.channels.select("channel_id", "handle", "title")
        .join(kpis, "channel_id", "left")
        .join(source, "channel_id", "left")
        .join(country, "channel_id", "left")
        .join(peak, "channel_id", "left")
    )
    return out.select(
        "channel_id", "handle", "title", "total_views", "subscribed_view_share",
        "top_source", "top_country", "peak_date", "peak_views",
    )


def column_types(lines: DataFrame, columns: list[str]) -> DataFrame:
    """The inferred type of each text column over all rows of ``lines``:
    ``column_name, dtype``; no rows when ``lines`` is empty.  One aggregate
    pass counts, per column, the values that look like integers, decimals
    and booleans."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in columns:
        col = F.col(c)
        aggs += [
            F.count(col).alias(f"{c}__nn"),
            F.count_if(col.rlike(r"^-?[0-9]+$")).alias(f"{c}__int"),
            F.count_if(strip_space(col).rlike(DECIMAL_PATTERN)).alias(f"{c}__dec"),
            F.count_if(col.isin("True", "False")).alias(f"{c}__bool"),
        ]
    stats = lines.agg(*aggs).where(F.col("_n") > 0)
    rows = []
    for c in columns:
        n, nn = F.col("_n"), F.col(f"{c}__nn")
        dtype = (
            F.when((nn == n) & (F.col(f"{c}__int") == n), F.lit("int64"))
            .when(F.col(f"{c}__dec") == nn, F.lit("float64"))
            .when((nn == n) & (F.col(f"{c}__bool") == n), F.lit("bool"))
            .otherwise(F.lit("object"))
        )
        rows.append(F.struct(F.lit(c).alias("column_name"), dtype.alias("dtype")))
    return stats.select(F.explode(F.array(*rows)).alias("r")).select("r.column_name", "r.dtype")


def data_dictionary(ex: Exports) -> DataFrame:
    """Every line-table column of each report that has current lines, with
    its inferred type and a blank description."""
    frames = []
    for report in REPORTS:
        lines = ex.current_lines(report)
        columns = [c for c in ex.tables.line_table(report).columns if c not in ("file_id", "line_no")]
        types = column_types(lines, columns).select(
            F.lit(report).alias("table_name"), "column_name", "dtype", F.lit("").alias("description")
        )
        frames.append(types)
    return reduce(lambda a, b: a.unionByName(b), frames)
