"""Query behaviour on small export sets built in each test."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from channelscope.operators import aggregates, rankings
from channelscope.plans import report, warehouse
from channelscope.sources.exports import file_date_formats

from builders import T0, file_row, line_rows, make_exports

D = dt.date


def _key(row):
    return tuple((v is None, v if v is not None else 0) for v in row)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_key)


def day_line(n, date, views):
    return (n, date, {"views": views})


def status_line(n, status, views):
    return (n, "2025-06-01", {"subscription_status": status, "views": views})


def geo_line(n, date, country, views):
    return (n, date, {"geography": country, "views": views})


def video_line(n, video, title, views):
    return (n, "2025-06-01", {"content": video, "video_title": title, "views_from_playlist": views})


def traffic(line_no, date, source, views):
    return (line_no, date, {"traffic_source": source, "views": views})


def test_folder_and_file_choice(spark):
    files = [
        file_row(1, 10, "Traffic Sources_ch", hours=5),
        file_row(2, 10, "traffic source_ch", hours=1),       # first prefix wins, any case
        file_row(3, 10, "traffic source_ch", hours=3, name="a.csv"),
        file_row(4, 10, "traffic source_ch", hours=3, name="b.csv"),  # same time: greatest name
        file_row(5, 10, "Device type_ch", hours=9),
        file_row(6, None, "Traffic Source_orphan", hours=9),
    ]
    lines = {"traffic": line_rows("traffic", 4, [traffic(1, "2025-06-01", "External", "5")])
             + line_rows("traffic", 3, [traffic(1, "2025-06-01", "External", "7")])}
    ex = make_exports(spark, files, lines)
    chosen = rows(ex.chosen_folders, "channel_id", "report", "folder", "prefix", "candidates")
    assert chosen == [(10, "traffic", "traffic source_ch", "Traffic Source_", 2)]
    assert rows(ex.current_files, "file_id") == [(4,)]
    assert rows(aggregates.traffic_totals(ex), "traffic_source", "total_views") == [("External", 5)]


def test_file_date_format_is_chosen_per_file(spark):
    files = [file_row(1, 10, "Date_ch"), file_row(2, 10, "Date_ch", hours=-1)]
    lines = {"dates": line_rows("dates", 1, [day_line(1, "2025-02-06", "1"), day_line(2, "2/7/2025", "2"),
                                             day_line(3, "Total", "3"), day_line(4, None, "4")])}
    ex = make_exports(spark, files, lines)
    fmt = rows(file_date_formats(ex.current_lines("dates")), "file_id", "format", "parsed", "rejected")
    assert fmt == [(1, "yyyy-MM-dd", 1, 3)]
    assert rows(aggregates.daily_views(ex), "date", "views") == [(D(2025, 2, 6), 1.0)]


def test_null_and_literal_unknown_sources(spark):
    files = [file_row(1, 10, "Traffic Source_ch")]
    lines = {"traffic": line_rows("traffic", 1, [
        traffic(1, "2025-06-01", None, "1"),
        traffic(2, "2025-06-01", "Unknown", "2"),
        traffic(3, "2025-06-01", "unmeasured", None),
        traffic(4, "2025-06-01", "unmeasured", "n/a"),
    ])}
    ex = make_exports(spark, files, lines)
    assert rows(aggregates.traffic_totals(ex), "traffic_source", "total_views") == [
        ("Unknown", 1), ("Unknown", 2), ("unmeasured", None)]
    share = rows(rankings.traffic_share(ex), "traffic_source", "views", "share", "is_leader")
    assert share == [("Unknown", 2, 1.0, True), ("unmeasured", 0, 0.0, False)]


def test_subscribed_share_rules(spark):
    files = [file_row(1, 10, "Subscription_ch")]
    lines = {"subscriptions": line_rows("subscriptions", 1, [
        status_line(1, "Subscribed", "1"), status_line(2, "Not subscribed", "3"), status_line(3, None, "5")])}
    ex = make_exports(spark, files, lines)
    assert rows(aggregates.kpi_subscribed_share(ex), "subscribed_view_share") == [(0.25,)]
    assert rows(aggregates.legacy_subscribed_share(ex), "subscribed_view_share") == [(1.0,)]
    split = rows(aggregates.subscriber_split(ex), "subscribed_views", "other_views", "total_views")
    assert split == [(1, 3, 4)]


def test_kpis_for_a_channel_without_exports(spark):
    files = [file_row(1, 10, "Traffic Source_ch")]
    channels = [(10, "a", "A", "US", T0), (20, "b", "B", None, T0)]
    ex = make_exports(spark, files, {}, channels=channels)
    kpis = {r["channel_id"]: tuple(r)[1:] for r in aggregates.kpi_table(ex).collect()}
    assert kpis[20] == (0, 0, 0, None, 0.0, None)
    lines = rows(report.kpi_lines(aggregates.kpi_table(ex)).where("channel_id = 20"), "position", "line")
    assert lines == [(1, "total_videos: 0"), (2, "total_views: 0"), (3, "total_likes: 0"),
                     (4, "avg_view_duration_sec: nan"), (5, "subs_total_gain: 0.0"),
                     (6, "subscribed_view_share: nan")]


def test_top_country_share_is_of_the_top_n(spark):
    files = [file_row(1, 10, "Geography_ch")]
    lines = {"geography": line_rows("geography", 1, [
        geo_line(1, "2025-06-01", "US", "6"), geo_line(2, "2025-06-01", "IN", "3"),
        geo_line(3, "2025-06-01", "ET", "1"), geo_line(4, "2025-06-01", "us", "1")])}
    ex = make_exports(spark, files, lines)
    top = rows(rankings.top_country_share(ex, k=2), "rank", "country", "country_name", "share", "is_leader")
    assert top == [(1, "US", "United States", 6 / 9, True), (2, "IN", "India", 3 / 9, False)]
    flags = dict(rows(rankings.flag_leader(ex), "country", "is_leader"))
    assert flags == {"US": True, "us": True, "IN": False, "ET": False}


def test_top_videos_and_titles(spark):
    files = [file_row(1, 10, "Content_ch")]
    lines = {"content": line_rows("content", 1, [
        video_line(1, "a", "Show: Ai one", "5"), video_line(2, "a", "Show: Ai one", "5"),
        video_line(3, "b", "show: ai ONE", "10"), video_line(4, "c", None, "7"), video_line(5, None, "Empty", None),
        (0, None, {"content": "Total", "views_from_playlist": "99"}),
    ])}
    ex = make_exports(spark, files, lines)
    top = rows(rankings.top_videos(ex), "rank", "title", "views", "is_leader")
    assert top == [(1, "Show: AI one", 10, True), (2, "show: ai ONE", 10, True)]
    titles = rows(rankings.top_titles(ex), "rank", "title", "playlist_views")
    assert titles[:2] == [(1, "Show: Ai one", 10), (2, "show: ai ONE", 10)]
    assert (3, None, 7) in titles and (4, "Empty", None) in titles
    heads = dict(rows(report.headlines(ex), "insight", "headline"))
    assert heads["top_video"] == "AI one leads playlist-sourced views"


def test_merge_equals_sequential_upserts(spark):
    files = [file_row(1, 10, "Geography_ch", hours=1), file_row(2, 10, "Geography_ch", hours=2),
             file_row(3, 10, "Geography_ch", hours=3)]
    lines = {"geography": line_rows("geography", 1, [geo_line(1, "2025-06-01", "US", "1"),
                                                     geo_line(2, "2025-06-02", "US", "2"),
                                                     geo_line(3, "2025-06-01", None, "3")])
             + line_rows("geography", 2, [geo_line(1, "2025-06-01", "US", "10"), geo_line(2, "2025-06-01", "US", "5")])
             + line_rows("geography", 3, [geo_line(1, "6/3/2025", "IN", "7"), geo_line(2, "Total", "IN", "8")])}
    ex = make_exports(spark, files, lines)
    merged = rows(warehouse.warehouse_merge(ex), "date", "country", "views", "file_id")
    assert merged == sorted([(D(2025, 6, 1), "US", 15, 2), (D(2025, 6, 2), "US", 2, 1),
                             (D(2025, 6, 1), None, 3, 1), (D(2025, 6, 3), "IN", 7, 3)], key=_key)
    sums = warehouse.geography_file_sums(ex)
    table = None
    for fid in (1, 2, 3, 2, 1):  # one file at a time, then files merged again
        table = warehouse.merge_daily_geography(table, sums.where(F.col("file_id") == fid))
    sequential = rows(table, "date", "country", "views", "file_id")
    assert sequential == merged
