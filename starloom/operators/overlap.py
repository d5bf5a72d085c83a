"""Exact co-occurrence counts: the number of groups two items share, for groups of any size.

Pairs are generated from tiles of a few hundred items, and the tiles of a large group are
distributed across all tasks. A *hot* group, one whose pairs would outnumber all memberships, is
normally not expanded at all. Two items that share ``k`` groups remain a candidate pair after each
drops its ``k - 1`` largest groups, because neither drops the smallest group they share. Shared hot
groups are counted afterwards by intersecting two short arrays (the ``giants`` column). This is the
prefix filter of Chaudhuri, Ganti and Kaushik (2006).

Pairs that qualify through hot groups alone are found between *equivalence classes* of items with
identical hot groups. Only qualifying class pairs are expanded into item pairs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    size,
    sort_array,
    struct,
)

from starloom.operators.joins import lookup_join
from starloom.operators.ranking import top_n_per_group
from starloom.operators.sizing import task_count
from starloom.sources.scratch import materialize

ITEMS_PER_TILE = 256


def count_shared_groups(
    df: DataFrame,
    item_col: str,
    keys: Sequence[str],
    min_shared: int,
    top_n: int | None = None,
) -> DataFrame:
    """Return (item_a, item_b, shared) for item_a < item_b sharing at least ``min_shared`` groups.

    ``df`` must be a materialized table of distinct, non-null memberships, with groups identified by
    ``keys``. If ``top_n`` is set, pairs outside both items' ``top_n`` may be pruned, ranking by
    Jaccard similarity, then ``shared``, then id.
    """
    members = df.select(col(item_col).alias("item"), *keys)
    sizes = members.groupBy(*keys).agg(count("*").alias("size"))
    total_size, max_size = sizes.agg(F.sum("size"), F.max("size")).first()
    meets_threshold = col("shared") >= min_shared
    if not total_size or max_size <= ITEMS_PER_TILE:
        untiled = members.withColumns({"tile": lit(0), "weight": lit(1)})
        return _count_pairs(_pairs_within_tiles(_build_tiles(untiled, keys))).filter(
            meets_threshold
        )

    hot_threshold = max(ITEMS_PER_TILE, math.isqrt(2 * total_size))
    with_size = lookup_join(
        members, materialize(sizes.filter(col("size") > ITEMS_PER_TILE)), keys
    )
    with_size = with_size.fillna({"size": 1})
    non_hot = with_size.filter(col("size") <= hot_threshold).withColumn(
        "weight", lit(1)
    )
    if max_size <= hot_threshold:
        return _count_pairs(_tiled_pairs(non_hot, keys)).filter(meets_threshold)

    # The collected arrays are bounded: there are fewer than sqrt(total_size) hot groups.
    largest_first = sort_array(collect_list(struct("size", *keys)), asc=False)
    hot_groups = with_size.filter(col("size") > hot_threshold).groupBy("item")
    hot_groups = materialize(hot_groups.agg(largest_first.alias("giants")))
    hot_pairs = _pairs_sharing_hot_groups(members, hot_groups, keys, min_shared, top_n)
    pairs = _count_pairs(_tiled_pairs(non_hot, keys).unionByName(hot_pairs))
    return _add_hot_group_counts(pairs, hot_groups).filter(meets_threshold)


def _pairs_sharing_hot_groups(
    members: DataFrame,
    hot_groups: DataFrame,
    keys: Sequence[str],
    min_shared: int,
    top_n: int | None,
) -> DataFrame:
    """Return zero-weight pairs of items that share at least ``min_shared`` hot groups."""
    hot_groups = hot_groups.filter(size("giants") >= min_shared)
    classes = materialize(hot_groups.groupBy("giants").agg(F.min("item").alias("item")))
    prefix = F.slice("giants", max(min_shared, 1), size("giants"))
    candidates = _tiled_pairs(
        classes.select("item", inline(prefix), lit(0).alias("weight")), keys
    )
    class_pairs = _add_hot_group_counts(_count_pairs(candidates), classes).filter(
        col("shared") >= min_shared
    )
    class_pairs = class_pairs.selectExpr(
        "stack(2, item_a, item_b, item_b, item_a) AS (own, theirs)"
    )
    class_pairs = materialize(class_pairs.union(classes.select("item", "item")))

    class_ids = classes.withColumnRenamed("item", "own")
    items = targets = materialize(
        lookup_join(hot_groups, class_ids, ["giants"], "inner").drop("giants")
    )
    if top_n is not None:
        # Counting only shared hot groups, a class's most similar items have the fewest groups.
        with_counts = items.join(members.groupBy("item").count(), "item")
        targets = materialize(
            top_n_per_group(with_counts, ["own"], ["count", "item"], top_n + 1)
        )
    probes = lookup_join(items, class_pairs, ["own"], "inner").repartition(
        task_count(members.sparkSession)
    )
    pairs = lookup_join(
        probes, targets.selectExpr("own theirs", "item other"), ["theirs"], "inner"
    )
    return pairs.filter(
        "item < other" if top_n is None else "item <> other"
    ).selectExpr(
        "least(item, other) AS item_a", "greatest(item, other) AS item_b", "0 AS weight"
    )


def _add_hot_group_counts(pairs: DataFrame, hot_groups: DataFrame) -> DataFrame:
    for side in "ab":
        side_groups = hot_groups.selectExpr(
            f"item AS item_{side}", f"giants AS giants_{side}"
        )
        pairs = pairs.join(side_groups, f"item_{side}", "left")
    shared_expr = "shared + coalesce(array_size(array_intersect(giants_a, giants_b)), 0) AS shared"
    return pairs.selectExpr("item_a", "item_b", shared_expr)


def _tiled_pairs(members: DataFrame, keys: Sequence[str]) -> DataFrame:
    tile = expr(f"int(pmod(xxhash64(item), ceil(size / {ITEMS_PER_TILE})))")
    tiles = _build_tiles(members.withColumn("tile", tile), [*keys, "size"])
    multi_tile = tiles.filter(col("size") > ITEMS_PER_TILE)
    left = multi_tile.filter("tile > 0").withColumn(
        "earlier", expr("explode(sequence(0, tile - 1))")
    )
    right = multi_tile.selectExpr(*keys, "tile AS earlier", "items AS others")
    partitioned = left.repartition(task_count(members.sparkSession), *keys, "earlier")
    cross_tile_pairs = (
        partitioned.join(right, [*keys, "earlier"])
        .selectExpr("explode(items) AS one", "others", "weight")
        .selectExpr("one", "explode(others) AS other", "weight")
        .selectExpr(
            "least(one, other) AS item_a", "greatest(one, other) AS item_b", "weight"
        )
    )
    return _pairs_within_tiles(tiles).unionByName(cross_tile_pairs)


def _build_tiles(members: DataFrame, keys: Sequence[str]) -> DataFrame:
    # An explicit partition count stops AQE from coalescing partitions whose output is much larger.
    partitioned = members.repartition(task_count(members.sparkSession), *keys, "tile")
    return partitioned.groupBy(*keys, "tile", "weight").agg(
        collect_list("item").alias("items")
    )


def _pairs_within_tiles(tiles: DataFrame) -> DataFrame:
    exploded = tiles.selectExpr("explode(items) AS item_a", "items", "weight")
    pairs = exploded.selectExpr("item_a", "explode(items) AS item_b", "weight")
    return pairs.filter("item_a < item_b")


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item_a", "item_b").agg(F.sum("weight").alias("shared"))
