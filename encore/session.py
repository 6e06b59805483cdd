"""Session helpers: a tuned SparkSession and the shared work folder.

Jobs that cut lineage or write intermediate tables put them under the
cluster's checkpoint folder (``spark.checkpoint.dir``), which on a cluster is
shared storage every executor can reach.  Only when the session names none
(a laptop, a test) is a folder under the SQL warehouse used instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Checkpoints go when the frames that read them are gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # A busy show's sessions are merged before they meet in one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Streaming state (the sale ids seen, open days' totals) lives on disk in
    # RocksDB instead of the executors' heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "encore", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are written for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if unset.

    The cluster's own setting wins.  Without one, a folder under the SQL
    warehouse is registered so that ``DataFrame.checkpoint`` works, but only on
    a local master: elsewhere executors may not share that folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        configured = warehouse.rstrip("/") + "/_encore_checkpoints"
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def work_root(spark: SparkSession) -> str:
    """Root for tables the jobs write: a sibling of the checkpoint folder's contents."""
    return checkpoint_root(spark) + "/encore_tables"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, so concurrent runs never collide."""
    return f"{work_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"
