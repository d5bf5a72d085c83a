"""Message passing over a bipartite graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from starloom.operators.joins import SaltedRows, find_hot_keys
from starloom.operators.sizing import fits_broadcast
from starloom.sources.scratch import materialize, release

CHECKPOINT_INTERVAL = 5


class BipartiteGraph:
    """A materialized edge list with one row per connected (``left_col``, ``right_col``) pair.

    High-degree nodes are detected once, and their edges are salted across all tasks. Within a
    ``with`` block, an edge list too large to broadcast is cached once per side, partitioned and
    sorted by that side's join key, so no step shuffles it.
    """

    def __init__(self, edges: DataFrame, left_col: str, right_col: str):
        self.links = materialize(edges)
        self._opposite = {left_col: right_col, right_col: left_col}
        self._is_large = not fits_broadcast(self.links)
        self._by_side = {}
        for side, opposite in self._opposite.items():
            hot_keys = find_hot_keys(self.links, [side]) if self._is_large else []
            self._by_side[side] = SaltedRows(
                self.links, [side], hot_keys, xxhash64(opposite)
            )

    def __enter__(self) -> BipartiteGraph:
        if self._is_large:
            for salted_edges in self._by_side.values():
                salted_edges.persist()
        return self

    def __exit__(self, *_) -> None:
        for salted_edges in self._by_side.values():
            salted_edges.rows.unpersist()

    def attach(self, values: DataFrame, side: str) -> DataFrame:
        """Inner-join the edges to the node ``values`` on the ``side`` column."""
        return self._by_side[side].join(values, "inner")

    def send(self, values: DataFrame, side: str, *aggregates: Column) -> DataFrame:
        """Aggregate edge columns and neighbour values for each node opposite ``side``."""
        return self.attach(values, side).groupBy(self._opposite[side]).agg(*aggregates)

    def bounce(
        self, values: DataFrame, side: str, steps: int, *aggregates: Column
    ) -> DataFrame:
        """Run :meth:`send` ``steps`` times, alternating sides, and return the materialized result.

        Periodic checkpoints truncate the lineage, which bounds both query planning time and
        recomputation after an executor is lost.
        """
        checkpoints = []
        for step in range(steps):
            if step and step % CHECKPOINT_INTERVAL == 0:
                values = materialize(values)
                release(*checkpoints)
                checkpoints = [values]
            values = self.send(values, side, *aggregates)
            side = self._opposite[side]
        result = materialize(values)
        release(*checkpoints)
        return result
