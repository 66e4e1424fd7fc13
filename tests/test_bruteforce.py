"""Queries without a SQL statement, checked against plain-Python versions of
their rules on the generated tables."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from channelscope import jobs
from channelscope.operators import aggregates
from channelscope.plans import report
from channelscope.sources.exports import REPORT_PREFIXES, Exports
from channelscope.sources.tables import ExportTables


def report_of(folder):
    for report_name, prefixes in REPORT_PREFIXES.items():
        if any(folder.lower().startswith(p.lower()) for p in prefixes):
            return report_name
    return None


def key(text):
    return re.sub(r"[^a-z0-9]+", "", text.lower())


def fuzzy_py(names, candidates):
    seen, usable = set(), []
    for n in names:
        k = key(n)
        if k and k not in seen:
            seen.add(k)
            usable.append((n, k))
    for c in candidates:
        for n, k in usable:
            if k == key(c):
                return n
    for c in candidates:
        ck = key(c)
        if len(ck) < 3:
            continue
        for n, k in usable:
            if ck in k or k in ck:
                return n
    return None


@pytest.fixture(scope="module", params=["small", "odd"])
def root(request, sf_small, sf_odd):
    return sf_small if request.param == "small" else sf_odd


def export_rows(root):
    return pq.read_table(f"{root}/export_files.parquet").to_pylist()


def test_kpi_lines_follow_the_kpi_table(spark, root):
    ex = Exports(ExportTables.read(spark, root))
    kpis = aggregates.kpi_table(ex).collect()
    expected = set()
    for row in kpis:
        for pos, (name, is_int) in enumerate(report.KPI_COLUMNS, start=1):
            v = row[name]
            text = str(v) if is_int else ("nan" if v is None else repr(float(v)))
            expected.add((row["channel_id"], pos, f"{name}: {text}"))
    got = {(r["channel_id"], r["position"], r["line"]) for r in jobs.kpi_lines(spark, root).collect()}
    assert got == expected


def test_headlines_follow_their_inputs(spark, root):
    ex = Exports(ExportTables.read(spark, root))
    got = {(r["channel_id"], r["insight"]): r["headline"] for r in report.headlines(ex).collect()}
    peaks = {r["channel_id"]: r for r in jobs.peak_day(spark, root).collect()}
    for cid, p in peaks.items():
        assert got[(cid, "peak")] == f"Daily views peaked at {p['views']:,} on {p['date']:%b %d, %Y}"
    for r in jobs.subscriber_split(spark, root).collect():
        s = r["subscribed_share"]
        assert got[(r["channel_id"], "subscribers")] == (
            f"Subscribers contribute {100 * s:.0f}% of views — non-subs drive {100 * (1 - s):.0f}%")
    for r in jobs.top_country_share(spark, root).where("rank = 1").collect():
        assert got[(r["channel_id"], "country")] == (
            f"{r['country_name']} accounts for {100 * r['share']:.0f}% of attributable views")
    shares = {}
    for r in jobs.traffic_share(spark, root).collect():
        shares.setdefault(r["channel_id"], []).append((-r["views"], r["traffic_source"], r["share"]))
    for cid, items in shares.items():
        _, src, share = min(items)
        assert got[(cid, "traffic")] == f"{src} traffic drives {100 * share:.0f}% of views"
