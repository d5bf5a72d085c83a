"""Mergeable quantile sketches of non-negative values, stored as DataFrame rows.

Values are counted in logarithmic buckets ("DDSketch", Masson, Rim and Lee, 2019). A sketch has one
row (bucket, count, least) per non-empty bucket, so its size depends on the value range rather than
the row count. Sketches are merged per bucket, which distributes even the largest group across many
tasks and makes the result independent of merge order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, floor, isnotnull, log, when


def sketch(
    df: DataFrame, keys: Sequence[str], value_col: str, relative_error: float
) -> DataFrame:
    """Sketch ``value_col`` per group. Nulls are ignored, and zeros go in the null bucket."""
    if relative_error <= 0:
        raise ValueError("The relative error must be above 0.")
    bucket = floor(log(value_col) / math.log1p(relative_error)).alias("bucket")
    by_bucket = df.filter(isnotnull(value_col)).groupBy(*keys, bucket)
    return by_bucket.agg(count("*").alias("count"), F.min(value_col).alias("least"))


def merge(sketches_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by ``keys``. This is equivalent to sketching their combined values."""
    by_bucket = sketches_df.groupBy(*keys, "bucket")
    return by_bucket.agg(F.sum("count").alias("count"), F.min("least").alias("least"))


def quantiles(
    sketches_df: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return each sketch's value ``count`` and its ``quantiles`` at the given probabilities.

    Each estimate is an observed value. The exact quantile exceeds it by at most the relative error.
    """
    running_window = Window.partitionBy(*keys).orderBy("least")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cdf = F.sum("count").over(running_window) / F.sum("count").over(full_window)
    cdf_df = sketches_df.withColumn("share", cdf)
    quantile_cols = [
        F.min(when(col("share") >= p, col("least"))) for p in probabilities
    ]
    return cdf_df.groupBy(*keys).agg(
        F.sum("count").alias("count"), array(*quantile_cols).alias("quantiles")
    )
