"""Session settings and shared locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for dates and timestamps, adaptive
# execution for runtime re-planning (partition coalescing, skew splits, broadcast
# conversion only when the measured side is small), streaming state in RocksDB (the
# per-event deduplication state grows with the feed), and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "matchflow",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or need scratch tables write below it. On a cluster it
    must be set (a machine-local folder would not be shared). Only when the whole
    application runs on one machine (a ``local`` master) and nothing is set, a
    fresh temporary folder is taken and registered for the session.
    """
    sc = spark.sparkContext
    value = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        value = tempfile.mkdtemp(prefix="matchflow-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(value)
    return value.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the checkpoint folder for one run."""
    return f"{checkpoint_dir(spark)}/matchflow-{purpose}-{uuid.uuid4().hex[:12]}"


def lake_root(spark: SparkSession) -> str:
    """Root of the data lake zones: ``spark.matchflow.lakeRoot`` if set, else a fresh
    folder below the checkpoint folder."""
    value = spark.conf.get("spark.matchflow.lakeRoot", None)
    return value.rstrip("/") if value else work_dir(spark, "lake")
