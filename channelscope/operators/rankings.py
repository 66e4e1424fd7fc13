"""Per-channel top-k lists, leaders and peaks.

Top-k per channel uses ``row_number()`` over a per-channel window followed by
a ``rank <= k`` filter; Spark plans this as a partial ``WindowGroupLimit``
before the shuffle, so each map task forwards at most k rows per channel even
when one channel holds most of the data.  Leaders and peaks are
``min(struct(...))`` aggregates, which combine map-side as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelscope.functions.labels import UNKNOWN_LABEL, country_name, fix_acronym
from channelscope.functions.readings import count_reading
from channelscope.sources.exports import Exports

TOP_N = 10


def top_k(df: DataFrame, by: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each ``by`` group in ``order``, numbered 1..k."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def leaders(df: DataFrame, by: list[str], label: str, value: str) -> DataFrame:
    """Per ``by`` group, the ``label`` with the greatest ``value`` (ties: the
    smallest label), as ``by + ["leader"]``.  A map-side-combining aggregate."""
    best = F.min(F.struct((-F.col(value)).alias("neg"), F.col(label).alias("label")))
    return df.groupBy(*by).agg(best["label"].alias("leader"))


def top_video_rows(ex: Exports, k: int = TOP_N) -> DataFrame:
    """Per channel, the k content lines with the most views (not aggregated)."""
    lines = ex.data_lines("content").select(
        "channel_id",
        F.coalesce("content", F.lit("")).alias("video_id"),
        F.coalesce("video_title", F.lit("")).alias("title"),
        count_reading("views_from_playlist").alias("views"),
    )
    ranked = top_k(lines, ["channel_id"], [F.desc_nulls_last("views"), "video_id", "title"], k)
    return ranked.select("channel_id", "rank", "video_id", "title", "views")


def top_titles(ex: Exports, k: int = TOP_N) -> DataFrame:
    """Per channel, the k exact titles with the most summed playlist views;
    the NULL title is a group of its own."""
    sums = ex.data_lines("content").groupBy("channel_id", F.col("video_title").alias("title")).agg(
        F.sum(count_reading("views_from_playlist")).alias("playlist_views")
    )
    ranked = top_k(sums, ["channel_id"], [F.desc_nulls_last("playlist_views"), F.asc_nulls_last("title")], k)
    return ranked.select("channel_id", "rank", "title", "playlist_views")


def top_videos(ex: Exports, k: int = TOP_N) -> DataFrame:
    """Per channel, the k titles with the most views, acronym-fixed, with the
    leader flagged (any title equal to rank 1's, ignoring case)."""
    sums = (
        ex.data_lines("content")
        .where(F.col("video_title").isNotNull())
        .groupBy("channel_id", F.col("video_title").alias("raw_title"))
        .agg(F.sum(count_reading("views_from_playlist")).alias("views"))
        .where(F.col("views").isNotNull())
    )
    ranked = top_k(sums, ["channel_id"], [F.desc("views"), "raw_title"], k)
    first = F.first("raw_title").over(Window.partitionBy("channel_id").orderBy("rank"))
    return ranked.select(
        "channel_id",
        "rank",
        fix_acronym("raw_title").alias("title"),
        "views",
        (F.lower("raw_title") == F.lower(first)).alias("is_leader"),
    )


def top_countries(ex: Exports, k: int = TOP_N) -> DataFrame:
    """Per channel, the k exact country texts with the most views; the NULL
    country is its own group, shown as ``Unknown``."""
    sums = ex.data_lines("geography").groupBy("channel_id", "geography").agg(
        F.sum(count_reading("views")).alias("total_views")
    )
    ranked = top_k(sums, ["channel_id"], [F.desc_nulls_last("total_views"), F.asc_nulls_last("geography")], k)
    return ranked.select(
        "channel_id",
        "rank",
        F.coalesce("geography", F.lit(UNKNOWN_LABEL)).alias("country"),
        "total_views",
    )


def _label_views(ex: Exports, report: str, label: str, out: str) -> DataFrame:
    """Views per channel and non-NULL exact label, NULL views as 0."""
    return (
        ex.data_lines(report)
        .where(F.col(label).isNotNull())
        .groupBy("channel_id", F.col(label).alias(out))
        .agg(F.coalesce(F.sum(count_reading("views")), F.lit(0).cast("bigint")).alias("views"))
    )


def top_country_share(ex: Exports, k: int = TOP_N) -> DataFrame:
    """Per channel, the top k countries, named, with each one's share of the
    top-k views and the leader flagged.  Shares and the leader are windows
    over at most k rows per channel."""
    sums = _label_views(ex, "geography", "geography", "country")
    ranked = top_k(sums, ["channel_id"], [F.desc("views"), "country"], k).withColumn(
        "country_name", country_name("country")
    )
    per_channel = Window.partitionBy("channel_id")
    total = F.sum("views").over(per_channel)
    first_name = F.first("country_name").over(per_channel.orderBy("rank"))
    return ranked.select(
        "channel_id",
        "rank",
        "country",
        "country_name",
        "views",
        (F.col("views") / F.when(total == 0, F.lit(1)).otherwise(total)).alias("share"),
        (F.lower("country_name") == F.lower(first_name)).alias("is_leader"),
    )


def _share_with_leader(sums: DataFrame, label: str) -> DataFrame:
    """Add each label's share of its channel total and the leader flag.  The
    totals and leaders are per-channel aggregates joined back on channel_id,
    so no channel's labels have to fit in one task."""
    stats = sums.groupBy("channel_id").agg(
        F.sum("views").alias("_total"),
        F.min(F.struct((-F.col("views")).alias("neg"), F.col(label).alias("label")))["label"].alias("_leader"),
    )
    joined = sums.join(stats, "channel_id")
    denom = F.when(F.col("_total") == 0, F.lit(1)).otherwise(F.col("_total"))
    return joined.withColumns({
        "share": F.col("views") / denom,
        "is_leader": F.lower(F.col(label)) == F.lower(F.col("_leader")),
    }).drop("_total", "_leader")


def traffic_share(ex: Exports) -> DataFrame:
    """Views per channel and non-NULL source, share of the channel total and
    the leader flag (any source equal to the leader, ignoring case)."""
    sums = _label_views(ex, "traffic", "traffic_source", "traffic_source")
    return _share_with_leader(sums, "traffic_source").select(
        "channel_id", "traffic_source", "views", "share", "is_leader"
    )


def flag_leader(ex: Exports) -> DataFrame:
    """Views per channel and non-NULL country with the leader flagged."""
    sums = _label_views(ex, "geography", "geography", "country")
    return _share_with_leader(sums, "country").select("channel_id", "country", "views", "is_leader")


def peak_day(ex: Exports) -> DataFrame:
    """Per channel, the daily line with the greatest views (earliest date on
    ties); single lines, not daily sums."""
    lines = ex.data_lines("dates").select("channel_id", "date", count_reading("views").alias("views"))
    best = F.min(F.struct((-F.col("views")).alias("neg"), F.col("date").alias("date"), F.col("views").alias("views")))
    return (
        lines.where(F.col("views").isNotNull())
        .groupBy("channel_id")
        .agg(best.alias("b"))
        .select("channel_id", F.col("b.date").alias("date"), F.col("b.views").alias("views"))
    )
