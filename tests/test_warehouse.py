"""Reloads, callers' SQL and CSV output, on rows written by hand."""

from __future__ import annotations

import pytest

from channelscope.plans import warehouse


@pytest.fixture
def reload(spark, tmp_path):
    """Reloads one row per table, its columns in reverse order."""

    def run(views):
        frames = {}
        for report, schema in warehouse.TABLE_SCHEMAS.items():
            row = spark.sql("select " + ", ".join(
                f"cast({views if name == 'views' else 'null'} as {kind}) as {name}"
                for name, kind in (x.split() for x in schema.split(", "))
            ))
            frames[report] = row.select(*reversed(row.columns))
        return warehouse.table_reload(spark, "reloaded", str(tmp_path), frames)

    yield run
    spark.sql("DROP DATABASE IF EXISTS reloaded CASCADE")


def test_reload_keeps_the_table_definition(spark, reload):
    assert {x.rows for x in reload(1).collect()} == {1}
    spark.sql("ALTER TABLE reloaded.traffic SET TBLPROPERTIES ('owner_team' = 'growth')")
    assert {x.rows for x in reload(2).collect()} == {1}
    assert spark.sql("SHOW TBLPROPERTIES reloaded.traffic ('owner_team')").first().value == "growth"
    assert [tuple(x) for x in spark.table("reloaded.traffic").collect()] == [(None, None, 2)]


def test_callers_query_with_values(spark, reload):
    reload(7).collect()
    database = spark.catalog.currentDatabase()
    query = "SELECT views FROM traffic WHERE views > :least AND coalesce(traffic_source, :source) = :source"
    values = {"least": 5, "source": "' OR 1 = 1 --"}
    assert [x.views for x in warehouse.warehouse_sql(spark, "reloaded", query, values).collect()] == [7]
    assert warehouse.warehouse_sql(spark, "reloaded", query, values | {"least": 9}).count() == 0
    assert {x.tableName for x in warehouse.list_tables(spark, "reloaded").collect()} == set(warehouse.TABLE_NAMES.values())
    assert spark.catalog.currentDatabase() == database
