"""Tables in, intermediate tables out."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelscope.session import checkpoint_root


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


# Rows go to Python tasks in batches of so many bytes.
BATCH_BYTES = 6_000_000


def bound_batches(spark: SparkSession) -> None:
    """Limit the batches of rows that Python tasks get by their bytes, unless the session
    has a limit of its own: ten thousand rows, Spark's measure, can be any amount of text."""
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, str(BATCH_BYTES))


_SCRATCH: ContextVar[str | None] = ContextVar("scratch", default=None)


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run, in the storage that all executors share."""
    return f"{_SCRATCH.get() or checkpoint_root(spark) + '/llm'}/{name}-{uuid.uuid4().hex}"


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Every folder made inside is deleted at the end: write what must outlast it to a
    folder named before."""
    folder = new_folder(spark, "scratch")
    outer = _SCRATCH.set(folder)
    try:
        yield
    finally:
        _SCRATCH.reset(outer)
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """``df`` written once to shared storage (``path``, or a new folder) and read back:
    later steps start from the files, whatever happens to the executors that made them."""
    path = path or new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, key: str, parts: int, name: str) -> DataFrame:
    """Like ``stored``, dealt into ``parts`` by the hash of ``key``: grouping the
    result by ``key`` needs no shuffle."""
    spark, table = df.sparkSession, f"stored_{uuid.uuid4().hex}"
    df.write.bucketBy(parts, key).option("path", new_folder(spark, name)).saveAsTable(table)
    found = spark.table(table)
    # Only the name goes; the files of a table with a path of its own stay.
    spark.sql(f"DROP TABLE {table}")
    return found


def id_bucket(column: str, buckets: int) -> Column:
    """crc32 of the id as text, modulo ``buckets``; -1 for a missing id."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % buckets, F.lit(-1))
