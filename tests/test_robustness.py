"""Runs over tables stored as folders, tables that are missing, and rebuilds."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from channelscope import jobs
from channelscope.plans import warehouse
from channelscope.sources.exports import Exports

TABLES = ["channels", "export_files", "content_lines", "traffic_lines", "geography_lines",
          "subscription_lines", "daily_lines"]


def rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture()
def folders(spark, sf_small, tmp_path):
    """The tables as folders of several files each."""
    for name in TABLES:
        spark.read.parquet(f"{sf_small}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_streams_read_tables_that_are_folders(spark, folders):
    assert rows(jobs.traffic_totals_stream(spark, folders)) == rows(jobs.traffic_totals(spark, folders))
    assert rows(jobs.daily_views_stream(spark, folders)) == rows(jobs.daily_views(spark, folders))


def test_reload_keeps_every_text(spark, sf_small):
    jobs.table_reload(spark, sf_small).collect()
    database, _ = jobs._warehouse_db(spark, sf_small, "table_reload")
    loaded = spark.table(f"`{database}`.`{warehouse.TABLE_NAMES['content']}`")
    assert rows(loaded) == rows(warehouse.conformed_table(Exports.read(spark, sf_small), "content"))


def test_warehouse_build_follows_a_new_location(spark, sf_small, tmp_path):
    ex = Exports.read(spark, sf_small)
    warehouse.warehouse_build(ex, spark, "moved_build", f"{tmp_path}/one")
    ex.tables.lines._frames["traffic"] = ex.tables.line_table("traffic").limit(0)
    second = dict(map(tuple, warehouse.warehouse_build(ex, spark, "moved_build", f"{tmp_path}/two").collect()))
    assert second[warehouse.TABLE_NAMES["traffic"]] == 0


def test_callers_sql_leaves_the_session_where_it_was(spark, sf_small, tmp_path):
    warehouse.warehouse_build(Exports.read(spark, sf_small), spark, "asked_build", f"{tmp_path}/w")
    before = spark.catalog.currentDatabase()
    counted = warehouse.warehouse_sql(spark, "asked_build", f"select count(*) from {warehouse.TABLE_NAMES['traffic']}")
    assert counted.first()[0] > 0
    assert spark.catalog.currentDatabase() == before


def test_a_missing_table_marks_only_its_own_report(spark, sf_small, tmp_path):
    for name in TABLES:
        if name != "traffic_lines":
            os.symlink(f"{sf_small}/{name}.parquet", f"{tmp_path}/{name}.parquet")
    found = jobs.ingest_exports(spark, str(tmp_path)).collect()
    assert {r["status"] for r in found if r["report"] == "traffic" and r["folder"]} == {"ERROR"}
    assert "ERROR" not in {r["status"] for r in found if r["report"] != "traffic" or not r["folder"]}
