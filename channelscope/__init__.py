"""channelscope: video-channel analytics on Spark.

Raw analytics exports of many channels arrive as export-file metadata plus
line tables whose values are text exactly as exported.  The package picks the
current export of every channel and report, reads its dirty numbers and dates,
conforms five typed tables, and computes KPIs, rankings, shares, trends and
report text as lazy DataFrames.

Layout:

* ``functions``  -- Column expressions (readings of dirty text, labels, formats).
* ``sources``    -- the raw tables, export selection, headers, CSV in and out.
* ``operators``  -- aggregations, rankings, windows, data-quality checks.
* ``plans``      -- multi-step jobs: ingest, warehouse, reports.
* ``streaming``  -- Structured Streaming versions of the ingest and totals.
* ``jobs``       -- one function ``(spark, root) -> DataFrame`` per query.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
