"""Task-level product quantization: assign vectors to inverted lists and search tile pairs."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.buffers import to_binary_array, to_byte_buffer
from starloom.llm.product_quantizer import ProductQuantizer
from starloom.operators.components import union_find

_ASSIGN_BATCH_SIZE = 1024
_MIN_SAMPLES_PER_LIST = 8
# Allow for rounding error: distance table lookups are summed in single precision.
_LOOKUP_TOLERANCE = 5e-3


@dataclass(frozen=True)
class VectorIndex:
    """Similarity index with one product quantizer per vector dimensionality in the sample."""

    quantizers: Mapping[int, ProductQuantizer]
    min_cosine: float

    @classmethod
    def fit(
        cls, sample: pa.Table, lists: int, min_cosine: float, recall: float
    ) -> VectorIndex:
        quantizers = {}
        for dimensions, rows in _group_by_dimensions(sample):
            n_lists = min(lists, len(rows) // _MIN_SAMPLES_PER_LIST + 1)
            quantizers[dimensions] = ProductQuantizer.fit(
                _normalize_vectors(rows), n_lists, min_cosine, recall
            )
        return cls(quantizers, min_cosine)

    def place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Assign each vector to an inverted list and quantize it.

        Appends ``probed`` (the lists to probe, assigned list first), ``code`` (the PQ code) and
        ``error`` (the quantization error).
        """
        for batch in batches:
            for start in range(0, len(batch), _ASSIGN_BATCH_SIZE):
                for dimensions, rows in _group_by_dimensions(
                    batch.slice(start, _ASSIGN_BATCH_SIZE)
                ):
                    quantizer = self._quantizer(dimensions)
                    vectors = _normalize_vectors(rows)
                    list_ids = quantizer.nearest_lists(vectors)
                    codes, errors = quantizer.encode(vectors, list_ids[:, 0])
                    row_offsets = np.arange(len(rows) + 1)
                    probed = pa.ListArray.from_arrays(
                        list_ids.shape[1] * row_offsets, list_ids.ravel()
                    )
                    rows = rows.append_column("probed", probed)
                    rows = rows.append_column(
                        "code", to_binary_array(codes, codes.shape[1] * row_offsets)
                    )
                    yield rows.append_column("error", pa.array(errors))

    def search(self, rows: pa.Table) -> pa.Table:
        """Return (node, n_links, root) for each vector with a match in this tile pair."""
        src, dst = self._linked_pairs(rows)
        copies = rows["copies"].to_numpy()
        nodes = rows["node"].to_numpy()
        n_links = np.bincount(src, copies[dst], len(rows)) + np.bincount(
            dst, copies[src], len(rows)
        )
        roots = nodes[union_find(len(rows), src, dst)]
        result = pa.table(
            {"node": nodes, "n_links": n_links.astype(np.int64), "root": roots}
        )
        return result.filter(n_links > 0)

    def _linked_pairs(self, rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        dimensions, list_id, stored_tile, query_tile = (
            rows[name][0].as_py()
            for name in ("dimensions", "list", "stored_tile", "query_tile")
        )
        tile_ids = rows["tile"].to_numpy()
        vectors = _normalize_vectors(rows)
        stored_indices = np.flatnonzero(tile_ids == stored_tile)
        query_indices = np.flatnonzero(tile_ids == query_tile)
        if not len(stored_indices) or not len(query_indices):
            return stored_indices[:0], query_indices[:0]

        codes = to_byte_buffer(rows["code"].combine_chunks())[0].reshape(len(rows), -1)
        approx_distances = self._quantizer(dimensions).distances(
            vectors[query_indices], list_id, codes[stored_indices]
        )
        # By the triangle inequality, each distance is off by at most the quantization error.
        max_distance = math.sqrt(2 - 2 * self.min_cosine) + _LOOKUP_TOLERANCE
        is_candidate = (
            approx_distances
            <= max_distance + rows["error"].to_numpy()[stored_indices, None]
        )
        if stored_tile == query_tile:
            is_candidate = np.triu(is_candidate, 1)

        stored_mask = is_candidate.any(axis=1)
        query_mask = is_candidate.any(axis=0)
        stored_indices = stored_indices[stored_mask]
        query_indices = query_indices[query_mask]
        is_match = vectors[stored_indices] @ vectors[query_indices].T >= self.min_cosine
        i, j = np.nonzero(is_match & is_candidate[np.ix_(stored_mask, query_mask)])
        return stored_indices[i], query_indices[j]

    def _quantizer(self, dimensions: int) -> ProductQuantizer:
        return self.quantizers.get(dimensions) or ProductQuantizer.untrained(dimensions)


def _group_by_dimensions(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, pa.Table]]:
    for dimensions in pc.unique(rows["dimensions"]):
        yield dimensions.as_py(), rows.filter(pc.equal(rows["dimensions"], dimensions))


def _normalize_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """L2-normalize vectors of equal dimensionality, scaling first so squaring cannot overflow."""
    vectors = np.asarray(pc.list_flatten(rows["vector"]), float).reshape(len(rows), -1)
    vectors = vectors / abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
