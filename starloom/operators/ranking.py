"""Top-N rows per group, with the limit applied map-side before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order_by``, numbered from 1 as ``place``.

    Spark applies the limit in each map task as well, so the task that ranks a hot group receives
    at most ``n`` rows from each map task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordering by ``version_cols`` descending, nulls last."""
    return top_n_per_group(df, keys, [desc(name) for name in version_cols], 1).drop(
        "place"
    )
