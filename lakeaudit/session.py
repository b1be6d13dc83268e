"""Session construction and the shared work folder for written tables."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job of the package relies on: UTC for all timestamps,
# adaptive execution (partition coalescing and skew-join splitting) and
# no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


# Starting points for a large cluster: many initial shuffle partitions that
# adaptive execution coalesces to ~256 MiB each, larger scan splits, skew-join
# splitting of partitions five times the median, and the RocksDB state store
# so streaming state can exceed executor memory.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "512m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "lakeaudit", master: str | None = None,
                  conf: dict[str, str] | None = None, cluster: bool = False) -> SparkSession:
    """Create (or reuse) a session with the package's default settings.

    ``cluster=True`` adds :data:`CLUSTER_CONF`; ``conf`` overrides both.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    base = {**DEFAULT_CONF, **(CLUSTER_CONF if cluster else {})}
    for key, value in {**base, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their tables, reports and streaming checkpoints below it so
    that every executor sees them and a lost executor can be replaced. Only
    a local session, whose executors share the machine, gets a temporary
    folder where none is set; on a cluster that is an error.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
            raise ValueError(
                "spark.checkpoint.dir is not set; point it at a folder that all "
                "executors share before running jobs that write tables")
        root = tempfile.mkdtemp(prefix="run-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/lakeaudit/{job}-{uuid.uuid4().hex}"
