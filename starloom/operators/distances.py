"""Pairwise site distances between two tiles, aggregated in the task to avoid shuffling pairs."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EARTH_RADIUS_METRES = 6_371_000
# Tolerance for floating-point error in Euclidean distances.
TOLERANCE_METRES = 1e-6
_MAX_PAIRS_IN_MEMORY = 100_000


def compare_tiles(
    tile_pairs: DataFrame, max_chord: float, find_nearest: bool
) -> DataFrame:
    """For each site in a row's ``own`` list, sum the ``other`` site weights within ``max_chord``.

    Returns (site, other_patch, other_weight) for sites with at least one match. ``find_nearest``
    adds the ``nearest`` other site and its great-circle distance as ``metres``, which is infinite
    if there is no such site.
    """

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, other = _SiteArrays(batch["own"]), _SiteArrays(batch["other"])
            for rows in _group_rows_by_shape(own.sizes, other.sizes):
                # The array axes are (row, own site, other site).
                probes, targets = (
                    own.of_rows(rows)[:, :, None],
                    other.of_rows(rows)[:, None, :],
                )
                deltas = (
                    a[probes] - b[targets] for a, b in zip(own.points, other.points)
                )
                chords = np.sqrt(sum(delta * delta for delta in deltas))
                in_radius = chords <= max_chord
                weights = (in_radius * other.weight[targets]).sum(2).ravel()
                result = {
                    "site": own.ids.take(probes.ravel()),
                    "other_patch": batch["other_patch"].take(
                        rows.repeat(probes.shape[1])
                    ),
                    "other_weight": weights,
                }
                if find_nearest:
                    result |= _find_nearest_sites(
                        own, probes, other, targets, np.where(in_radius, chords, np.inf)
                    )
                yield pa.record_batch(result).filter(weights > 0)

    schema = "site string, other_patch string, other_weight bigint"
    schema += ", metres double, nearest string" if find_nearest else ""
    return tile_pairs.select("own", "other", "other_patch").mapInArrow(
        compare_batches, schema
    )


class _SiteArrays:
    """A list column of sites, flattened into one array per field."""

    def __init__(self, lists: pa.ListArray):
        sites = lists.flatten()
        self.sizes = lists.value_lengths().to_numpy()
        self.starts = self.sizes.cumsum() - self.sizes
        self.ids = sites.field("site")
        self.weight, self.latitude, self.longitude, *self.points = (
            sites.field(name).to_numpy()
            for name in ("weight", "latitude", "longitude", *"xyz")
        )

    def of_rows(self, rows: np.ndarray) -> np.ndarray:
        """Return a matrix of site indices, one row per list. The lists must have equal length."""
        return self.starts[rows, None] + np.arange(self.sizes[rows[0]])


def _group_rows_by_shape(
    own_sizes: np.ndarray, other_sizes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield batches of row indices with matching list lengths, for vectorized processing."""
    for own_size, other_size in set(zip(own_sizes.tolist(), other_sizes.tolist())):
        rows = np.flatnonzero((own_sizes == own_size) & (other_sizes == other_size))
        batch_size = max(_MAX_PAIRS_IN_MEMORY // (own_size * other_size), 1)
        yield from (
            rows[start : start + batch_size]
            for start in range(0, len(rows), batch_size)
        )


def _find_nearest_sites(
    own: _SiteArrays,
    probes: np.ndarray,
    other: _SiteArrays,
    targets: np.ndarray,
    chords: np.ndarray,
) -> dict:
    """Find each probe's nearest other site.

    Near-ties are resolved by great-circle distance, and exact ties by list order.
    """
    is_same_site = own.latitude[probes] == other.latitude[targets]
    is_same_site &= own.longitude[probes] == other.longitude[targets]
    chords[is_same_site] = np.inf
    row, probe, target = np.nonzero(
        chords < chords.min(2, keepdims=True) + TOLERANCE_METRES
    )
    src = probes[row, probe, 0]
    dst = targets[row, 0, target]
    metres = np.full(chords.shape, np.inf)
    metres[row, probe, target] = _haversine_distance(
        own.latitude[src], own.longitude[src], other.latitude[dst], other.longitude[dst]
    )
    nearest_idx = np.take_along_axis(targets[:, 0], metres.argmin(2), 1)
    return {
        "metres": metres.min(2).ravel(),
        "nearest": other.ids.take(nearest_idx.ravel()),
    }


def _haversine_distance(
    from_lat: np.ndarray, from_lon: np.ndarray, to_lat: np.ndarray, to_lon: np.ndarray
) -> np.ndarray:
    lat_term = np.sin(np.radians(to_lat - from_lat) / 2) ** 2
    lon_term = np.sin(np.radians(to_lon - from_lon) / 2) ** 2
    haversine = (
        lat_term + np.cos(np.radians(from_lat)) * np.cos(np.radians(to_lat)) * lon_term
    )
    return 2 * EARTH_RADIUS_METRES * np.arcsin(np.sqrt(np.minimum(haversine, 1)))
