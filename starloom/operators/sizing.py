"""Size estimates for choosing a query plan without triggering a Spark job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_SMALL_INPUT_BYTES_PER_CORE = 64 << 20
_MIN_TASK_BYTES = 128 << 10
# Small enough for a single task to process quickly, regardless of key skew.
ONE_TASK_BYTES = 4 << 20


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file size for stored tables."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within the session's broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def fits_one_task(df: DataFrame) -> bool:
    return estimated_bytes(df) < ONE_TASK_BYTES


def coalesce_small_splits(df: DataFrame) -> DataFrame:
    """Coalesce the splits of many small files, for work that benefits from larger partitions."""
    return df.coalesce(min(estimated_bytes(df) // ONE_TASK_BYTES + 1, 1 << 30))


def task_count(spark: SparkSession) -> int:
    """Return the target number of tasks for a wide transformation."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def ensure_parallelism(
    df: DataFrame, min_task_bytes: int = _MIN_TASK_BYTES
) -> DataFrame:
    """Repartition an input too small to use every core, ahead of expensive per-row work.

    ``min_task_bytes`` is the minimum input size per task. Large inputs are returned unchanged to
    avoid a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(df)
    num_tasks = min(num_cores, size_bytes // min_task_bytes)
    if num_tasks <= 1 or size_bytes > num_cores * _SMALL_INPUT_BYTES_PER_CORE:
        return df
    return df.repartition(num_tasks)
