"""Session settings and shared storage locations."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Settings that suit this workload at any size: adaptive execution re-plans
# joins and partition counts from runtime statistics, and the small per-file
# and per-folder tables become broadcast joins only when they measure small.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "channelscope",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    A job that writes intermediate or final data needs this to be set to a
    folder every executor can reach.  Only a local-mode session, where driver
    and executors share one machine, gets a fresh scratch folder when the
    setting is missing.
    """
    directory = spark.conf.get("spark.checkpoint.dir", None)
    if not directory:
        directory = spark.sparkContext.getCheckpointDir()
    if not directory and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a shared folder "
            "(for example an object-store or HDFS path) before running jobs "
            "that write data"
        )
    return directory.rstrip("/")


def job_output_dir(spark: SparkSession, job: str, source_root: str) -> str:
    """A stable output folder for ``job`` run over the tables at ``source_root``.

    Reruns over the same input reuse the folder, so outputs are replaced
    rather than accumulated.
    """
    digest = hashlib.sha1(source_root.encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/channelscope/{digest}/{job}"
