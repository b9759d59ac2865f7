"""Session helpers: a tuned SparkSession and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC as the session zone (all plant times are UTC
# text without a zone), adaptive execution for runtime re-planning of joins and
# skewed partitions, no web UI, and streaming state in RocksDB instead of the heap.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# Runtime settings applied to any session a job is handed.  Constraint
# propagation re-derives filters from every join and projection; on the long
# time-parsing expressions of the facts it multiplies planning time while the
# plans already filter explicitly, so it is switched off.  Facts lie in one folder
# per day; a few dozen tasks list these faster than one task for each folder.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}


def build_session(master: str | None = None, app_name: str = "plantmart",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF, **JOB_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Plant times are UTC text; parse and render them in UTC.  Also applies the other job settings."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, scratch tables and stream state.

    On a cluster this is the folder named by ``spark.checkpoint.dir`` (it must
    be on shared storage).  Only a local session without that setting gets a
    fresh temporary folder, which is then registered as the checkpoint folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="plantmart-"))
    return spark.sparkContext.getCheckpointDir()


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique sub-folder of the work folder for one run of one job."""
    import uuid

    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


__all__ = ["build_session", "ensure_utc", "work_dir", "scratch_dir", "DEFAULT_CONF"]
