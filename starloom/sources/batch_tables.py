"""Parquet tables written in numbered batches, one folder per batch.

Rewriting a batch number overwrites that batch, and readers only see fully written batches.
An interrupted job can therefore retry its last batch without losing or duplicating rows.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import LongType, StructField, StructType

from starloom.operators.ranking import latest_per_key
from starloom.sources import folders
from starloom.sources.tables import replace_table

BATCH_NO = "batch_no"
# Maximum number of batches before they are compacted into a snapshot.
MAX_BATCHES = 16
# Maximum number of keys in an IN filter; beyond this, a full scan is just as cheap.
MAX_LOOKUP_KEYS = 500
# Sampling the first rows is usually enough to tell whether a DataFrame exceeds that limit.
_KEY_SAMPLE_ROWS = 8 * MAX_LOOKUP_KEYS
_FOLDER_NAME = re.compile(r"(\d+)-(batch|snapshot)")


class BatchTable:
    """An append-only table, read as the union of its batches.

    Tables that must commit atomically pass one of them, written last, as ``committed_by``. Their
    batches become visible only once that table has a batch with the same number.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        committed_by: BatchTable | None = None,
        max_batches: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self.committed_by = committed_by
        self.max_batches = max_batches or MAX_BATCHES

    def batch_numbers(self) -> list[int]:
        """Return the live batch numbers, oldest first."""
        return list(self._live_folders())

    def next_batch_no(self) -> int:
        return max(self.batch_numbers(), default=-1) + 1

    def write(self, df: DataFrame, batch_no: int) -> DataFrame:
        """Write ``df`` as the given batch and return the written rows."""
        return self._write(df, batch_no, "batch")

    def write_snapshot(self, df: DataFrame, batch_no: int) -> DataFrame:
        """Write ``df`` as a full snapshot. Older folders are no longer read and may be expired."""
        return self._write(df, batch_no, "snapshot")

    def add(
        self,
        df: DataFrame,
        batch_no: int,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame] = DataFrame.unionByName,
    ) -> DataFrame:
        """Like :meth:`write`, with compaction to limit small files in frequently read tables.

        Once there are ``max_batches`` batches, writes a snapshot of ``merge_fn(existing, df)``.
        Either way, only the added rows are returned.
        """
        if len(self._live_folders(batch_no)) < self.max_batches:
            return self.write(df, batch_no)
        new_rows = df.to(self.schema)
        self.write_snapshot(merge_fn(self.read(batch_no), new_rows), batch_no)
        return new_rows

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table, optionally as it was before the given batch."""
        return self.read_numbered(before).drop(BATCH_NO)

    def read_numbered(self, before: int | None = None) -> DataFrame:
        """Like :meth:`read`, with the ``batch_no`` that wrote each row."""
        return self._scan(list(self._live_folders(before).values()))

    def _write(self, df: DataFrame, batch_no: int, kind: str) -> DataFrame:
        batch_df = df.to(self.schema).withColumn(BATCH_NO, lit(batch_no).cast("long"))
        return replace_table(batch_df, f"{self.path}/{batch_no:010d}-{kind}").drop(
            BATCH_NO
        )

    def _live_folders(self, before: int | None = None) -> dict[int, str]:
        """Return complete, committed folders by batch number, from the latest snapshot onward."""
        committed = (
            set(self.committed_by.batch_numbers()) if self.committed_by else None
        )
        matches = map(
            _FOLDER_NAME.fullmatch,
            reversed(folders.list_children(self.spark, self.path)),
        )
        live = {}
        for match in filter(None, matches):
            batch_no = int(match[1])
            folder = f"{self.path}/{match[0]}"
            if before is not None and batch_no >= before:
                continue
            if committed is not None and batch_no not in committed:
                continue
            if folders.is_complete(self.spark, folder):
                live[batch_no] = folder
                if match[2] == "snapshot":
                    break
        return dict(sorted(live.items()))

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        schema = StructType([*self.schema, StructField(BATCH_NO, LongType())])
        if not paths:
            null_struct = lit(None).cast(schema).alias("row")
            return self.spark.range(1).select(null_struct).select("row.*").limit(0)
        return self.spark.read.schema(schema).parquet(*paths)


class SortedTable(BatchTable):
    """An append-only table whose files are sorted by ``key`` to enable Parquet data skipping."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, key: str
    ):
        super().__init__(spark, path, schema)
        self.key = key

    def keys_to_seek(self, lookup: DataFrame) -> list:
        """Collect the distinct keys of ``lookup``, or enough to exceed ``MAX_LOOKUP_KEYS``."""
        keys = lookup.select(self.key)
        key_rows = keys.take(_KEY_SAMPLE_ROWS)
        if len(key_rows) == _KEY_SAMPLE_ROWS and len(set(key_rows)) <= MAX_LOOKUP_KEYS:
            key_rows = keys.distinct().take(MAX_LOOKUP_KEYS + 1)
        return list({row[0] for row in key_rows})

    def read_around(
        self, lookup: DataFrame | list, before: int | None = None
    ) -> DataFrame:
        """Read rows whose key is in ``lookup``, or all rows if it has over ``MAX_LOOKUP_KEYS`` keys.

        Rows include ``batch_no``. For repeated reads, pass the result of :meth:`keys_to_seek`.
        """
        keys = self.keys_to_seek(lookup) if isinstance(lookup, DataFrame) else lookup
        df = self.read_numbered(before)
        return (
            df if len(keys) > MAX_LOOKUP_KEYS else df.filter(col(self.key).isin(keys))
        )

    def _write(self, df: DataFrame, batch_no: int, kind: str) -> DataFrame:
        return super()._write(df.sortWithinPartitions(self.key), batch_no, kind)


class KeyedTable(BatchTable):
    """A merge-on-read table with one row per key, taken from the latest batch containing that key.

    A batch stores only its upserted rows, so write cost scales with the changes, not table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        committed_by: BatchTable | None = None,
        max_batches: int | None = None,
    ):
        super().__init__(spark, path, schema, committed_by, max_batches)
        self.keys = list(keys)

    def upsert(self, df: DataFrame, batch_no: int) -> DataFrame:
        """Upsert and return the rows of ``df``, which must have unique keys.

        Key comparison is null-safe.
        """
        return self.add(df, batch_no, self._overlay)

    def read_numbered(self, before: int | None = None) -> DataFrame:
        paths = list(self._live_folders(before).values())
        base = self._scan(paths[:1])
        if len(paths) <= 1:
            return base
        changes = self._scan(paths[1:])
        if len(paths) > 2:
            changes = latest_per_key(changes, self.keys, [BATCH_NO])
        return self._overlay(base, changes)

    def _overlay(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        join_condition = expr(
            " AND ".join(f"old.{key} <=> new.{key}" for key in self.keys)
        )
        unmatched = base.alias("old").join(
            changes.alias("new"), join_condition, "left_anti"
        )
        return unmatched.unionByName(changes.select(*base.columns))
