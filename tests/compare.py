"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math
from datetime import date, datetime

import duckdb

RAW_TABLES = (
    "channels", "export_files", "content_lines", "traffic_lines",
    "geography_lines", "subscription_lines", "daily_lines",
)


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    result = con.execute(sql)
    cols = [d[0] for d in result.description]
    return cols, result.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, round(v, 6))
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, datetime):
        return (1, v.replace(tzinfo=None).isoformat())
    if isinstance(v, date):
        return (1, v.isoformat())
    if isinstance(v, int):
        return (1, float(v))
    return (1, str(v))


def normalized(rows):
    return sorted(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_df, root: str, sql: str):
    cols, expected = duckdb_rows(root, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    a, b = normalized(got), normalized(expected)
    if a != b:
        extra = [r for r in a if r not in b][:5]
        missing = [r for r in b if r not in a][:5]
        raise AssertionError(
            f"{len(a)} rows vs {len(b)} expected; unexpected {extra}; missing {missing}"
        )
