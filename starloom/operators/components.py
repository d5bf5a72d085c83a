"""Connected components by randomized contraction.

In each iteration, every task runs union-find on its local edges, and every node is assigned the
minimum-rank root that any task found for it. Ranks are re-randomized in each iteration, so even a
long chain shrinks by a constant factor and the number of iterations is logarithmic (Bögeholz, Brand
and Todor, 2020). A high-degree node emits one row per task, and the number of edges never grows.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from starloom.operators.joins import lookup_join
from starloom.operators.sizing import coalesce_small_splits
from starloom.sources.scratch import materialize, release

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_BATCHES_IN_MEMORY = 100


def build_star_edges(
    members: DataFrame, node_col: str, keys: Sequence[str]
) -> DataFrame:
    """Build an edge from each node to the smallest node with the same ``keys``."""
    hubs = members.groupBy(*keys).agg(F.min(node_col).alias("_hub"))
    return lookup_join(members, hubs, keys, "inner").select(node_col, "_hub").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, label) for every node in the two-column ``edges``. Self-loops are allowed.

    Two nodes share a label if and only if they are connected. The label is a node of the component.
    """
    edges = edges.toDF("a", "b")
    label_history = []
    for seed in itertools.count():
        contracted = materialize(_contract_edges(coalesce_small_splits(edges), seed))
        labels = contracted.select("node", "label")
        label_history.append(labels)
        if contracted.filter("is_disputed").isEmpty():
            break
        for end in "ab":
            relabelled = lookup_join(
                edges, labels.withColumnRenamed("node", end), [end], "inner"
            )
            edges = relabelled.drop(end).withColumnRenamed("label", end)
        cross_edges = edges.filter("a <> b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        old_edges = edges
        edges = materialize(cross_edges.distinct())
        release(old_edges)
    release(edges)

    labels = label_history.pop()
    for earlier_labels in reversed(label_history):
        joined = lookup_join(earlier_labels, labels.toDF("label", "final"), ["label"])
        later_labels = labels
        labels = materialize(
            joined.selectExpr("node", "coalesce(final, label) AS label")
        )
        release(later_labels)
    return labels


def _contract_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with its minimum-rank root, and flag nodes with conflicting local roots."""
    node_type = edges.schema["a"].dataType.simpleString()
    ranked = edges.selectExpr(
        "a", "b", *[f"xxhash64({e}, {seed}) AS rank_{e}" for e in "ab"]
    )
    roots = ranked.mapInArrow(_find_local_roots, f"node {node_type}, root {node_type}")
    return roots.groupBy("node").agg(
        expr(f"min(struct(xxhash64(root, {seed}), root)).root AS label"),
        expr("min(root) <> max(root) AS is_disputed"),
    )


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while chunk := list(itertools.islice(batches, _MAX_BATCHES_IN_MEMORY)):
        ends = pa.concat_arrays(
            [batch[end] for end in "ab" for batch in chunk]
        ).dictionary_encode()
        codes = ends.indices.to_numpy()
        ranks = np.empty(len(ends.dictionary), np.int64)
        ranks[codes] = np.concatenate(
            [batch[f"rank_{end}"] for end in "ab" for batch in chunk]
        )
        rank_order = np.argsort(ranks)
        nodes = ends.dictionary.take(rank_order)
        roots = union_find(len(nodes), *np.split(np.argsort(rank_order)[codes], 2))
        yield pa.record_batch({"node": nodes, "root": nodes.take(roots)})


def union_find(node_count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Run vectorized union-find: link the larger root to the smaller, then compress paths."""
    parent = np.arange(node_count)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[src] != parent[dst]
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
    return parent
