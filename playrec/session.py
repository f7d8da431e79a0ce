"""Session settings and shared storage locations for playrec jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on.

    All times in the data are UTC, and day/hour buckets are UTC buckets, so the session
    time zone is fixed to UTC. Adaptive execution lets Spark pick broadcast joins from
    measured sizes, coalesce small shuffles and split skewed join partitions.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def task_count(spark: SparkSession) -> int:
    """Partitions for rows that are small but cost much work each.

    Adaptive execution merges small partitions by their bytes, down to a single task. It leaves a
    repartition alone if that names its number of partitions.
    """
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at storage every executor can reach. Only a
    local-mode session without the setting gets a private temporary folder, which is then
    also registered as the RDD checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    key = sc.applicationId
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="playrec-")
        sc.setCheckpointDir(_LOCAL_FALLBACK[key])
    return _LOCAL_FALLBACK[key]


def ensure_rdd_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, pointing it at the shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark) + "/rdd")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one job's outputs."""
    return f"{checkpoint_root(spark)}/playrec/{name}-{uuid.uuid4().hex[:12]}"
