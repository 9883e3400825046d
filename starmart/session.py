"""Session helpers: the shared work folder and recommended settings.

Intermediate results that must survive the loss of an executor are written
under the cluster's shared checkpoint folder (``spark.checkpoint.dir``).  A
session that names none gets a fresh private folder only when it runs in
local mode, as tests do; on a cluster the setting is required.
"""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a session should carry for these jobs: adaptive execution re-plans
# joins by their real sizes, splits skewed partitions and coalesces small ones;
# stream state lives in RocksDB off the JVM heap, so it can outgrow memory.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables of this session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="starmart-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def new_run_id() -> str:
    """A run id that sorts by start time and is unique across concurrent runs."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/starmart/{label}-{new_run_id()}"
    if path.startswith("file:") or "://" not in path:
        os.makedirs(_strip_scheme(path), exist_ok=True)
    return path
