"""Point-in-time join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id, struct

from starloom.operators.running import OrderedSlices


def as_of_join(
    df: DataFrame, versions: DataFrame, key: str, time_col: str, sequence: str
) -> DataFrame:
    """Join each row to the attributes of its key's latest version at or before ``time_col``.

    The integer column ``sequence`` breaks ties between versions with the same time. Every input
    row is returned exactly once, with nulls if no version matches; null keys and times never match.

    Both sides are unioned and sorted, then versions are forward-filled, so the work is linear even
    if one key has many rows and many versions.
    """
    attributes = [name for name in versions.columns if name not in (key, time_col)]
    changes = versions.filter(f"{key} IS NOT NULL AND {time_col} IS NOT NULL").select(
        key,
        time_col,
        lit(False).alias("_is_row"),
        col(sequence).cast("long").alias("_tie"),
        struct(*attributes).alias("_version"),
    )
    # Break ties by input partition ID so that duplicate rows can be split across slices.
    probes = df.withColumns(
        {"_is_row": lit(True), "_tie": spark_partition_id().cast("long")}
    )
    timeline = probes.unionByName(changes, allowMissingColumns=True)
    slices = OrderedSlices(timeline, [key], [time_col, "_is_row", "_tie"])
    matched = slices.last_known(timeline, _match=col("_version")).filter("_is_row")
    return matched.select(*df.columns, "_match.*")
