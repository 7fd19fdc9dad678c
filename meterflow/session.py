"""Session settings and the shared folder that jobs write their work files to."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session clock to UTC.

    Trip times are zoneless wall-clock values taken to be UTC. Functions such as
    ``date_format`` and zone conversions consult the session zone, so every job
    calls this before building its plan.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    On a cluster this setting names shared storage. Only when it is unset (tests,
    a laptop) and the master is local is a fresh local folder made and registered as the
    checkpoint dir; on a cluster other machines would not see it, so that is an error.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
        raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
    local = tempfile.mkdtemp(prefix="meterflow-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def partitions_for(df, target_bytes: int = TARGET_PARTITION_BYTES) -> int:
    """Partitions for ``df``: its estimated size over ``target_bytes``, and at least
    one per core up to ``spark.sql.shuffle.partitions``.

    The estimate is the total size of the plan's inputs (file sizes for scans), so
    the count follows the input: a month of a 100 TB history gets thousands of tasks,
    a test table gets one per core, and a small write on a large cluster does not
    scatter into thousands of tiny files.
    """
    spark = df.sparkSession
    floor = min(
        int(spark.sparkContext.defaultParallelism), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    # Sum of the scanned inputs: without cost-based statistics a join's own
    # estimate is the product of its sides, which says nothing about volume.
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    size = sum(int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size()))
    return max(floor, -(-size // target_bytes))


@contextmanager
def setting(spark: SparkSession, key: str, value: str):
    """Give a session setting another value for a while."""
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


@contextmanager
def shuffle_partitions(spark: SparkSession, n: int | None):
    """Temporarily use ``n`` shuffle partitions (no change when ``n`` is None).

    A streaming query copies the session settings when it starts and keeps its
    state partition count for the life of its checkpoint, so this is how a stream
    gets a state layout sized for it without changing the caller's session.
    """
    if n is None:
        yield
        return
    with setting(spark, "spark.sql.shuffle.partitions", str(int(n))):
        yield
