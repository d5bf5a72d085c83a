"""Global prefix sums over a table, computed from per-partition totals.

Rows are range-partitioned by sort key. Partition totals are collected and accumulated into offsets,
and each task adds its partition's offset to a local running sum. Range bounds and offsets are
literals in the query plan, so a retried task produces the same sums.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    when,
)

from starloom.llm.corpus import uniform
from starloom.operators.sizing import task_count

_SAMPLES_PER_PARTITION = 64


class PrefixSums:
    """Prefix sums of the integer columns ``value_cols``, ordered by the integer array ``key``.

    ``df`` must be materialized and contain those columns. Partitions are roughly balanced on the sum
    of the first value column. Rows with equal keys must have equal values. They are processed by one
    task in arbitrary order, so potential hot keys should be salted with :func:`append_row_id`.
    """

    def __init__(self, df: DataFrame, value_cols: Sequence[str]):
        self._cuts = _sample_range_bounds(df, value_cols[0])
        by_partition = df.groupBy(self._partition().alias("partition"))
        totals_df = by_partition.agg(*[F.sum(name).alias(name) for name in value_cols])
        totals_by_partition = {row["partition"]: row for row in totals_df.collect()}
        totals = [totals_by_partition.get(i) for i in range(len(self._cuts) + 1)]
        self._offsets = {
            name: list(
                accumulate((row[name] if row else 0 for row in totals), initial=0)
            )
            for name in value_cols
        }

    def total(self, value_col: str) -> int:
        return self._offsets[value_col][-1]

    def add_to(self, df: DataFrame) -> DataFrame:
        """Add ``partition`` and an exclusive prefix sum ``<column>_before`` per value column.

        ``df`` must have the rows passed to the constructor, and may have extra columns. It is
        shuffled once, after which each task holds one sorted partition.
        """
        assigned_df = df.withColumn("partition", self._partition())
        window = Window.partitionBy("partition").orderBy("key")
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )

        def build_prefix_sum(name: str) -> Column:
            offset = get(array_literal(self._offsets[name]), "partition")
            return offset + F.sum(name).over(running_window) - col(name)

        sum_cols = {f"{name}_before": build_prefix_sum(name) for name in self._offsets}
        return assigned_df.repartitionById(
            len(self._cuts) + 1, "partition"
        ).withColumns(sum_cols)

    def _partition(self) -> Column:
        """Binary search for the partition id: the number of range bounds below the row's key."""
        bounds = from_json(lit(json.dumps(self._cuts)), "array<array<bigint>>")
        steps = [lit(1 << bit) for bit in range(len(self._cuts).bit_length(), -1, -1)]

        def advance(index: Column, step: Column) -> Column:
            exceeds_bound = get(bounds, index + step - 1) < col("key")
            return when(exceeds_bound, index + step).otherwise(index)

        return aggregate(array(*steps), lit(0), advance)


def append_row_id(key: Column) -> Column:
    """Append a unique row id to the key so that duplicate rows can be split across partitions.

    The ids are nondeterministic until the result is materialized.
    """
    return concat(key, array(monotonically_increasing_id()))


def array_literal(values: Sequence[int]) -> Column:
    """Return a constant array that takes a single query plan node regardless of its length."""
    return from_json(lit(json.dumps(values)), "array<bigint>")


def _sample_range_bounds(df: DataFrame, weight_col: str) -> list[list[int | None]]:
    """Pick evenly spaced keys from a weighted sample. The bounds only affect load balancing."""
    n_partitions = task_count(df.sparkSession)
    total_weight = df.agg(F.sum(weight_col)).first()[0] or 1
    probability = col(weight_col) * (
        n_partitions * _SAMPLES_PER_PARTITION / total_weight
    )
    sample_df = df.filter(uniform("key") < probability).select("key").distinct()
    keys = sorted(
        sample_df.toArrow()["key"].to_pylist(),
        key=lambda key: [(part is not None, part) for part in key],
    )
    n_partitions = min(n_partitions, len(keys))
    return [keys[i * len(keys) // n_partitions - 1] for i in range(1, n_partitions)]
