"""Session settings and shared storage locations.

The library never creates its own SparkSession; callers pass one in.  The
helpers here read the locations the cluster names (``spark.checkpoint.dir``)
and derive per-run scratch folders under it, so that checkpoints and job
output live on storage that every executor and a restarted driver can reach.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WORK_DIR_CONF = "spark.weft.workDir"

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Joins whose parts are all this small are hashed; larger ones are sorted,
    # which can spill.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    # Iterations checkpoint every pass; drop those that nothing refers to.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (running counts, seen records) grows with the keys;
    # RocksDB keeps it on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "weft",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or return a session with the settings the operators assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder, registering it if needed.

    The folder comes from ``spark.checkpoint.dir`` (or one already set on the
    SparkContext).  It must be shared storage on a cluster, so there an
    unset folder is an error; only a local-mode session gets a fresh
    temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a shared folder before running iterative "
                "or file-writing jobs")
        # A local-mode session runs on one machine, whose disk is then shared
        # storage; give it a fresh folder of its own.
        configured = tempfile.mkdtemp(prefix="weft-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession) -> str:
    """Shared folder for job output and state: ``spark.weft.workDir`` or a
    ``weft`` folder beside the checkpoints."""
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = spark.conf.get(CHECKPOINT_CONF, None) or checkpoint_dir(spark)
    return base.rstrip("/") + "/weft-work"


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the work folder for one run's output."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
