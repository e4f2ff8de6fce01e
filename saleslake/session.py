"""Session helpers: a recommended session for local runs and a shared work folder.

Jobs that must cut lineage or stage intermediate tables write below the folder the
cluster names in ``spark.checkpoint.dir``. That folder must be shared storage that every
executor can reach, so a lost executor never takes intermediate results with it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app_name: str = "saleslake") -> SparkSession:
    """A local session with the settings the jobs are tuned for (AQE on, UTC, UI off)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", os.environ.get("SALESLAKE_DRIVER_MEMORY", "8g"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


#: Partitions that a shuffle starts with at least, before adaptive execution joins small ones. With more than
#: ``spark.shuffle.sort.bypassMergeThreshold`` (200), a task would hold all rows it sends in memory.
INITIAL_PARTITIONS = 200


def split_shuffles(spark: SparkSession) -> None:
    """Let the session's shuffles start with at least ``INITIAL_PARTITIONS`` partitions.

    Adaptive execution joins them only up to its advisory size, so what one task sorts doesn't grow with
    the input where ``spark.sql.shuffle.partitions`` is small. Hot keys are still split.
    """
    name = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    least = max(INITIAL_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    if int(spark.conf.get(name, None) or 0) < least:
        spark.conf.set(name, str(least))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory). Only a
    local-mode session without one gets a fresh folder of its own; a cluster session
    without one is an error, because a machine-local folder would not survive executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        configured = tempfile.mkdtemp(prefix="saleslake-ckpt-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    path = f"{root}/saleslake-work/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        local = path[len("file:"):]
        os.makedirs(local, exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path
