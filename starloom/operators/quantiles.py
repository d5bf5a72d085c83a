"""Exact quantiles, computed without collecting a group's values in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from starloom.operators.running import OrderedSlices


def values_at_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, **ranks: str
) -> DataFrame:
    """Return the values at the given ranks among each group's sorted non-null values.

    Each rank is a 1-based SQL expression in which ``n`` is the group's non-null count, for example
    ``median="(n + 1) DIV 2"``. Groups with only null values are omitted.
    """
    non_null = df.select(*keys, value_col).filter(col(value_col).isNotNull())
    histogram = non_null.groupBy(*keys, value_col).count()
    slices = OrderedSlices(non_null, keys, [value_col])
    cumulative_counts = slices.running_sum_and_total(
        histogram, col("count"), "reached", "n"
    )
    aggregates = [
        expr(f"min({value_col}) FILTER (WHERE reached >= {rank})").alias(name)
        for name, rank in ranks.items()
    ]
    return cumulative_counts.groupBy(*keys).agg(*aggregates)
