"""Per-channel totals, KPIs and shares over the current exports.

Every aggregation groups by ``channel_id`` first, so one job serves all
channels.  Sums and counts are plain ``groupBy().agg()`` calls: Spark adds a
partial (map-side) aggregate before the shuffle, so a channel or label that
holds a large share of the lines still leaves each task only one partial row
per group.  Distinct counts shuffle on (group, value) pairs, never on the
group alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelscope.functions.labels import UNKNOWN_LABEL, country_name, is_subscribed
from channelscope.functions.readings import count_reading, decimal_reading
from channelscope.sources.exports import Exports


def _views(report: str = "traffic"):
    return count_reading("views_from_playlist" if report == "content" else "views")


def traffic_totals(ex: Exports) -> DataFrame:
    """Views per channel and exact traffic-source text, largest first.

    The NULL source is its own group and is shown as ``Unknown`` after
    grouping, so a literal ``Unknown`` source can give a second such row.
    """
    lines = ex.data_lines("traffic")
    totals = lines.groupBy("channel_id", "traffic_source").agg(F.sum(_views()).alias("total_views"))
    return totals.select(
        "channel_id",
        F.coalesce("traffic_source", F.lit(UNKNOWN_LABEL)).alias("traffic_source"),
        "total_views",
    ).orderBy("channel_id", F.desc_nulls_last("total_views"), "traffic_source")


def audience_totals(ex: Exports) -> DataFrame:
    """Views per channel and exact audience text; NULL stays its own group."""
    lines = ex.data_lines("subscriptions")
    return (
        lines.groupBy("channel_id", F.col("subscription_status").alias("audience_type"))
        .agg(F.sum(_views()).alias("views"))
        .orderBy("channel_id", F.desc_nulls_last("views"), "audience_type")
    )


def group_summary(
    df: DataFrame, group_col: str, value_col: str, by: tuple[str, ...] = ("channel_id",)
) -> DataFrame:
    """Sum ``value_col`` per ``by`` and ``group_col``, NULL keys dropped, largest
    first with all-NULL sums last."""
    return (
        df.where(F.col(group_col).isNotNull())
        .groupBy(*by, group_col)
        .agg(F.sum(value_col).alias(value_col))
        .orderBy(*by, F.desc_nulls_last(value_col), group_col)
    )


def audience_summary(ex: Exports) -> DataFrame:
    """The report summary of views by audience type per channel."""
    lines = ex.data_lines("subscriptions").select(
        "channel_id",
        F.col("subscription_status").alias("audience_type"),
        _views().alias("views"),
    )
    return group_summary(lines, "audience_type", "views")


def daily_views(ex: Exports) -> DataFrame:
    """Views per channel and day as a double; an all-NULL day stays NULL."""
    return (
        ex.data_lines("dates")
        .groupBy("channel_id", "date")
        .agg(F.sum(_views()).cast("double").alias("views"))
        .orderBy("channel_id", "date")
    )


def daily_subs_gained(ex: Exports) -> DataFrame:
    """Subscribers gained per channel and day (decimal reading, summed)."""
    return (
        ex.data_lines("dates")
        .groupBy("channel_id", "date")
        .agg(F.sum(decimal_reading("subscribers_gained")).alias("subs_gained"))
        .orderBy("channel_id", "date")
    )


def video_daily_views(ex: Exports) -> DataFrame:
    """Playlist views and line count per channel, video id and day."""
    return (
        ex.data_lines("content")
        .groupBy("channel_id", F.col("content").alias("video_id"), "date")
        .agg(F.sum(_views("content")).alias("views"), F.count(F.lit(1)).alias("lines"))
    )


def global_country_totals(ex: Exports) -> DataFrame:
    """Views and channel count per exact country text across all channels."""
    lines = ex.data_lines("geography")
    totals = lines.groupBy(F.col("geography").alias("country")).agg(
        F.sum(_views()).alias("views"),
        F.count_distinct("channel_id").alias("channels"),
    )
    return totals.select(
        "country",
        F.when(F.col("country").isNotNull(), country_name("country")).alias("country_name"),
        "views",
        "channels",
    )


# ---------------------------------------------------------------- KPIs ----

def _per_channel(ex: Exports, stats: DataFrame, fill: dict) -> DataFrame:
    """Left-join per-channel ``stats`` onto every channel, filling gaps."""
    out = ex.channels.select("channel_id").join(stats, "channel_id", "left")
    return out.fillna(fill) if fill else out


def video_counts(ex: Exports) -> DataFrame:
    return (
        ex.data_lines("content")
        .groupBy("channel_id")
        .agg(F.count_distinct("content").alias("total_videos"))
    )


def kpi_video_count(ex: Exports) -> DataFrame:
    """Distinct non-NULL video ids per channel; 0 for a channel without any."""
    return _per_channel(ex, video_counts(ex), {"total_videos": 0})


def content_totals(ex: Exports) -> DataFrame:
    """Per channel: distinct videos, views, likes and mean duration, in one
    aggregate over the content data lines."""
    return (
        ex.data_lines("content")
        .groupBy("channel_id")
        .agg(
            F.count_distinct("content").alias("total_videos"),
            F.sum(_views("content")).alias("total_views"),
            F.sum(count_reading("likes")).alias("total_likes"),
            F.avg(decimal_reading("duration")).alias("avg_view_duration_sec"),
        )
    )


def subs_gain_totals(ex: Exports) -> DataFrame:
    return (
        ex.data_lines("dates")
        .groupBy("channel_id")
        .agg(F.sum(decimal_reading("subscribers_gained")).alias("subs_total_gain"))
    )


def kpi_totals(ex: Exports) -> DataFrame:
    """Content views and likes and subscriber gains per channel; 0 when absent."""
    content = content_totals(ex).drop("avg_view_duration_sec", "total_videos")
    out = _per_channel(ex, content, None).join(subs_gain_totals(ex), "channel_id", "left")
    return out.select(
        "channel_id",
        F.coalesce("total_views", F.lit(0).cast("bigint")).alias("total_views"),
        F.coalesce("total_likes", F.lit(0).cast("bigint")).alias("total_likes"),
        F.coalesce("subs_total_gain", F.lit(0.0)).alias("subs_total_gain"),
    )


def kpi_avg_duration(ex: Exports) -> DataFrame:
    """Unweighted mean of the duration over content lines; NULL when none."""
    stats = ex.data_lines("content").groupBy("channel_id").agg(
        F.avg(decimal_reading("duration")).alias("avg_view_duration_sec")
    )
    return _per_channel(ex, stats, None)


def subscribed_share_stats(ex: Exports, legacy: bool = False) -> DataFrame:
    """``channel_id, subscribed_view_share`` for channels with audience lines."""
    lines = ex.data_lines("subscriptions").where(F.col("subscription_status").isNotNull())
    views = _views()
    stats = lines.groupBy("channel_id").agg(
        F.sum(views).alias("t"),
        F.sum(F.when(is_subscribed("subscription_status", legacy), views)).alias("s"),
    )
    share = F.when(F.col("t") != 0, F.coalesce("s", F.lit(0)) / F.col("t"))
    return stats.select("channel_id", share.alias("subscribed_view_share"))


def kpi_subscribed_share(ex: Exports) -> DataFrame:
    """Subscribed views over all views with a known audience, per channel."""
    return _per_channel(ex, subscribed_share_stats(ex), None)


def legacy_subscribed_share(ex: Exports) -> DataFrame:
    """The share under the original KPI rule, which counts every label
    containing ``sub`` (``Not subscribed`` included) as subscribed."""
    return _per_channel(ex, subscribed_share_stats(ex, legacy=True), None)


def kpi_table(ex: Exports) -> DataFrame:
    """One KPI row per channel, even when some of its datasets are missing."""
    out = (
        ex.channels.select("channel_id")
        .join(content_totals(ex), "channel_id", "left")
        .join(subs_gain_totals(ex), "channel_id", "left")
        .join(subscribed_share_stats(ex), "channel_id", "left")
    )
    return out.select(
        "channel_id",
        F.coalesce("total_videos", F.lit(0).cast("bigint")).alias("total_videos"),
        F.coalesce("total_views", F.lit(0).cast("bigint")).alias("total_views"),
        F.coalesce("total_likes", F.lit(0).cast("bigint")).alias("total_likes"),
        "avg_view_duration_sec",
        F.coalesce("subs_total_gain", F.lit(0.0)).alias("subs_total_gain"),
        "subscribed_view_share",
    )


def subscriber_split(ex: Exports) -> DataFrame:
    """Subscribed and other views per channel with both shares; channels with
    no positive total give no row.  NULL views count as 0."""
    lines = ex.data_lines("subscriptions").where(F.col("subscription_status").isNotNull())
    views = F.coalesce(_views(), F.lit(0).cast("bigint"))
    sub = is_subscribed("subscription_status")
    stats = lines.groupBy("channel_id").agg(
        F.sum(F.when(sub, views).otherwise(0)).alias("subscribed_views"),
        F.sum(F.when(sub, 0).otherwise(views)).alias("other_views"),
    )
    total = F.col("subscribed_views") + F.col("other_views")
    share = F.col("subscribed_views") / F.col("total_views")
    return (
        stats.withColumn("total_views", total)
        .where(F.col("total_views") > 0)
        .select(
            "channel_id",
            "subscribed_views",
            "other_views",
            "total_views",
            share.alias("subscribed_share"),
            (F.lit(1.0) - share).alias("other_share"),
        )
    )


def daily_reconcile(ex: Exports) -> DataFrame:
    """Per channel and day: daily views against the sum of audience views."""
    daily = ex.data_lines("dates").groupBy("channel_id", "date").agg(
        F.sum(_views()).alias("daily_views")
    )
    status = ex.data_lines("subscriptions").groupBy("channel_id", "date").agg(
        F.sum(_views()).alias("status_views")
    )
    both = daily.join(status, ["channel_id", "date"], "full_outer")
    zero = F.lit(0).cast("bigint")
    return both.select(
        "channel_id",
        "date",
        "daily_views",
        "status_views",
        (F.coalesce("daily_views", zero) == F.coalesce("status_views", zero)).alias("matches"),
    )
