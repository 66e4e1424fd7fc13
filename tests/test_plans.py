"""Plan shapes that matter at scale, and properties that hold on any input."""

from __future__ import annotations

import pytest
from builders import file_row, line_rows, make_exports
from pyspark.sql import functions as F

from channelscope import jobs
from channelscope.operators import aggregates, rankings
from channelscope.plans import warehouse
from channelscope.sources.exports import Exports
from channelscope.sources.tables import LINE_TABLES, ExportTables


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def ex(spark, sf_small):
    return Exports(ExportTables.read(spark, sf_small))


def test_top_k_limits_each_partition_before_the_shuffle(ex):
    plan = plan_text(rankings.top_video_rows(ex))
    assert "WindowGroupLimit" in plan
    assert plan.count("WindowGroupLimit") >= 2  # a partial limit below the exchange and a final one


def test_scans_are_pruned_and_filtered(ex):
    plan = plan_text(aggregates.traffic_totals(ex))
    assert "ReadSchema: struct<file_id:bigint,date:string,traffic_source:string,views:string>" in plan
    assert "PushedFilters: [IsNotNull(file_id)]" in plan


def test_per_file_tables_are_broadcast_when_small(ex):
    views = aggregates.daily_views(ex)
    views.collect()
    plan = plan_text(views).split("== Initial Plan ==")[0]  # as adaptive execution settled it
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.fixture(scope="module")
def one_line(spark, tmp_path_factory):
    """Stored tables with one short line and many files: by size alone, the lines
    would be broadcast."""
    root = str(tmp_path_factory.mktemp("one_line"))
    files = [file_row(i, i, f"Traffic Source_channel-{i}") for i in range(50)]
    made = make_exports(spark, files, {"traffic": line_rows("traffic", 1, [(1, "2025-01-01", {"views": "3"})])}).tables
    made.export_files.write.parquet(f"{root}/export_files.parquet")
    for report, table in LINE_TABLES.items():
        made.line_table(report).write.parquet(f"{root}/{table}.parquet")
    return Exports(ExportTables(
        export_files=spark.read.parquet(f"{root}/export_files.parquet"),
        lines={report: spark.read.parquet(f"{root}/{table}.parquet") for report, table in LINE_TABLES.items()},
    ))


def test_merge_sums_by_hash(one_line):
    # Sorting the lines, with their files' names, takes memory that grows with them.
    steps = [x for x in plan_text(warehouse.warehouse_merge(one_line)).splitlines() if "Aggregate(" in x]
    assert all("HashAggregate(" in x for x in steps[:4])


def test_large_per_file_tables_are_shuffle_joined(spark, sf_small):
    # With Spark's own broadcasts switched off the join is a shuffle join.
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        limited = Exports(ExportTables.read(spark, sf_small))
        df = aggregates.daily_views(limited)
        assert "SortMergeJoin" in plan_text(df)
        assert df.count() == aggregates.daily_views(Exports(ExportTables.read(spark, sf_small))).count()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_shares_sum_to_one(ex):
    sums = rankings.traffic_share(ex).groupBy("channel_id").agg(F.sum("share").alias("s"), F.sum("views").alias("v"))
    for row in sums.collect():
        assert row["v"] == 0 or abs(row["s"] - 1.0) < 1e-9
    for row in aggregates.subscriber_split(ex).collect():
        assert abs(row["subscribed_share"] + row["other_share"] - 1.0) < 1e-12
        assert row["subscribed_views"] + row["other_views"] == row["total_views"]


def test_group_sums_add_up_to_channel_totals(ex):
    by_source = aggregates.traffic_totals(ex).groupBy("channel_id").agg(F.sum("total_views").alias("a"))
    totals = {r["channel_id"]: r["a"] for r in by_source.collect()}
    conformed = warehouse.conformed_table(ex, "traffic").groupBy("channel_id").agg(F.sum("views").alias("b"))
    for row in conformed.collect():
        assert totals[row["channel_id"]] == row["b"]


def test_warehouse_build_is_idempotent_and_reload_loads_by_name(spark, sf_small):
    first = {r["table_name"]: r["rows"] for r in jobs.warehouse_build(spark, sf_small).collect()}
    second = {r["table_name"]: r["rows"] for r in jobs.warehouse_build(spark, sf_small).collect()}
    assert first == second and set(first) == {"content", "traffic", "geography", "subscriptions", "dates"}
    reloaded = {r["table_name"]: r["rows"] for r in jobs.table_reload(spark, sf_small).collect()}
    again = {r["table_name"]: r["rows"] for r in jobs.table_reload(spark, sf_small).collect()}
    assert reloaded == first == again


def test_full_refresh_rerun_leaves_the_same_report(spark, sf_small):
    one = sorted(map(tuple, jobs.full_refresh(spark, sf_small).collect()))
    two = sorted(map(tuple, jobs.full_refresh(spark, sf_small).collect()))
    assert one == two
    channels = spark.read.parquet(f"{sf_small}/channels.parquet").count()
    kpi_rows = [r for r in one if r[1] == "kpi"]
    assert len(kpi_rows) == 6 * channels
