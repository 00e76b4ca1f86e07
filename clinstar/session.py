"""Session construction and the shared work folder.

Jobs that materialise intermediate results (dense keys, warehouse tables,
streaming checkpoints) write below the folder the cluster names in
``spark.checkpoint.dir``.  The library reads that setting from the session
and only chooses a folder of its own when it is unset on a local master,
as in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "clinstar",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces small shuffles at
    runtime; skew-join splitting stays on for the hot patient numbers that
    clinical feeds carry.  Timestamps in the feeds have no zone, so the
    session zone is pinned to UTC for the few places that need a zoned value
    (streaming watermarks).
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Streaming de-duplication keeps one entry per document id: keep it
        # on local disk in RocksDB rather than in executor memory.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for materialised intermediates.

    Taken from the session's checkpoint directory or the
    ``spark.checkpoint.dir`` setting.  When neither is set and the master is
    local, a fresh temporary folder is used; on a cluster the setting is
    required, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="clinstar-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path below the work folder for one run."""
    return f"{work_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
