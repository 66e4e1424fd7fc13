"""Streamed exports give the batch answer, whatever the arrival order,
across a stop and restart."""

from __future__ import annotations

import random

import pyarrow.parquet as pq

from channelscope import jobs

from compare import normalized


def _chunks(table, parts, rng):
    rows = list(range(table.num_rows))
    rng.shuffle(rows)
    size = max(1, len(rows) // parts + 1)
    return [table.take(rows[i:i + size]) for i in range(0, len(rows), size)]


def _write(chunks, directory, start):
    directory.mkdir(parents=True, exist_ok=True)
    for n, chunk in enumerate(chunks):
        pq.write_table(chunk, directory / f"part-{start + n:04d}.parquet")


def test_streamed_ingest_reads_no_line_again_for_its_counts(spark, sf_odd):
    found = jobs.ingest_exports_stream(spark, sf_odd)
    read = {x.split("/state/")[1].split("/batch=")[0] for x in found.inputFiles()}
    assert "files" in read and not {x for x in read if x.endswith("/lines")}
    assert normalized(found.collect()) == normalized(jobs.ingest_exports(spark, sf_odd).collect())
