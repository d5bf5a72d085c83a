"""Change detection for upserts into a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when


def with_merge_action(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the result of upserting ``source`` into ``target``, with an ``action`` column.

    The action is inserted, unchanged or updated for source rows, and kept for target-only rows.
    Keys must be unique on both sides, so the join has no skew. Value comparison is null-safe.
    """
    values = struct(*[name for name in source.columns if name not in keys])
    target_values = target.select(*keys, values.alias("_stored"))
    source_values = source.select(*keys, values.alias("_delivered"))
    action = (
        when(col("_stored").isNull(), "inserted")
        .when(col("_delivered").isNull(), "kept")
        .when(col("_stored") == col("_delivered"), "unchanged")
        .otherwise("updated")
    )
    joined = source_values.join(target_values, list(keys), "full")
    merged = joined.withColumn("_current", coalesce("_delivered", "_stored"))
    return merged.select(*keys, "_current.*", action.alias("action"))
