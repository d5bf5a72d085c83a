"""Equi-joins that handle key skew on the left side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from starloom.operators.sizing import fits_broadcast, fits_one_task, task_count

HOT_KEY_ROWS = 10_000
_MAX_HOT_KEYS = 1_000
_SAMPLES_PER_HOT_KEY = 50
_SALT_COLUMN = "_salt"


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot_key_rows: int | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``table`` on ``keys``, salting hot keys to avoid skew.

    A table within the broadcast threshold is joined directly, without shuffling ``rows``.
    Otherwise hot keys are salted, unless ``rows`` is small enough for a single task.
    ``how`` is inner, left, left_semi or left_anti.

    If ``rows`` is expensive to compute, pass a cheaper DataFrame with the same hot keys as
    ``like``.
    """
    like = rows if like is None else like
    hot_keys = (
        []
        if fits_broadcast(table) or fits_one_task(like)
        else find_hot_keys(like, keys, hot_key_rows)
    )
    return SaltedRows(rows, keys, hot_keys).join(table, how)


def lookup_join_all(rows: DataFrame, **tables: DataFrame) -> DataFrame:
    """Left-join several tables with :func:`lookup_join`, using each keyword as the join key.

    Hot keys are always detected on the original ``rows``, so no join runs just to plan the next.
    """
    joined = rows
    for key, table in tables.items():
        joined = lookup_join(joined, table, [key], like=rows)
    return joined


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], min_rows: int | None = None
) -> list[int]:
    """Return hashes of the most frequent keys with about ``min_rows`` rows or more, by sampling.

    The result only affects partitioning. A missed key is still joined correctly and holds at
    most 0.1% of the rows, which adaptive query execution (AQE) splits further.
    """
    min_rows = min_rows or HOT_KEY_ROWS
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    sample = rows.select(xxhash64(*keys).alias("key_hash")).sample(fraction, seed=1)
    frequent = (
        sample.groupBy("key_hash").count().filter(col("count") >= min_rows * fraction)
    )
    return [row.key_hash for row in frequent.orderBy(desc("count")).take(_MAX_HOT_KEYS)]


def is_hot_key(keys: Sequence[str], hot_keys: Sequence[int]) -> Column:
    """Return a predicate matching the key hashes returned by :func:`find_hot_keys`."""
    if not hot_keys:
        return lit(False)
    return expr(
        f"xxhash64({', '.join(keys)}) IN ({', '.join(f'{key}L' for key in hot_keys)})"
    )


class SaltedRows:
    """The left side of a join, salted to distribute the rows of ``hot_keys`` across all tasks.

    The salt is derived from the integer expression ``salt_by``. It defaults to the input partition
    ID, which separates even identical rows and does not depend on row order when a task is retried.
    There is one salt per task, and at least ``min_salts``. Extra salts reduce the imbalance caused
    by several salts hashing to the same task.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        hot_keys: Sequence[int],
        salt_by: Column | None = None,
        min_salts: int = 1,
    ):
        self.rows = rows
        self._on = list(keys)
        self._salts = None
        if hot_keys:
            typed_keys = [
                f"CAST({key} AS {rows.schema[key].dataType.simpleString()})"
                for key in keys
            ]
            num_salts = max(task_count(rows.sparkSession), min_salts)
            self._salts = when(is_hot_key(typed_keys, hot_keys), num_salts).otherwise(1)
            salt_by = spark_partition_id() if salt_by is None else salt_by
            self.rows = rows.withColumn(
                _SALT_COLUMN, pmod(salt_by, self._salts).cast("int")
            )
            self._on.append(_SALT_COLUMN)

    def persist(self) -> None:
        """Cache the rows partitioned and sorted, so repeated joins shuffle only the right side."""
        partitioned = self.rows.repartition(
            task_count(self.rows.sparkSession), *self._on
        )
        self.rows = partitioned.sortWithinPartitions(*self._on).persist()

    def join(self, table: DataFrame, how: str) -> DataFrame:
        """Join to ``table``, replicating its hot-key rows once per salt."""
        if self._salts is not None:
            table = table.withColumn(
                _SALT_COLUMN, explode(sequence(lit(0), self._salts - 1))
            )
        return self.rows.join(table, self._on, how).drop(_SALT_COLUMN)
