"""Exact fixed-radius neighbour search on the globe that scales to dense clusters of places.

Coordinates are converted to 3D Cartesian points, which avoids special cases at the antimeridian
and the poles. Then:

* places with identical coordinates are merged into a weighted *site*;
* space is divided into *patches* small enough that any two sites in a patch are neighbours;
* dense patches are split along a Z-order curve into compact *tiles* of bounded size.

Nearby tiles are paired by an equi-join on grid cells. Bounding-box checks resolve the pairs that
are entirely inside or outside the radius; only pairs on the boundary are compared site by site.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    size,
    sqrt,
    to_json,
    when,
)

from starloom.operators.distances import (
    EARTH_RADIUS_METRES,
    TOLERANCE_METRES,
    compare_tiles,
)
from starloom.operators.joins import lookup_join
from starloom.operators.running import OrderedSlices
from starloom.operators.sizing import task_count
from starloom.sources.scratch import materialize

TILE_SITES = 256
_CURVE_BITS = 20
_HOT_CELL_TILES = 200


def has_valid_coordinates() -> Column:
    """Return a predicate for coordinates that are in range and non-zero (zero means unknown)."""
    return expr("""
        latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
        AND latitude <> 0 AND longitude <> 0""")


class SiteIndex:
    """A spatial index over ``places``, which must have id, latitude and longitude columns.

    Only places with equal ``keys`` can be neighbours. ``sites`` has one row per position, with its
    smallest place id as ``site``, its number of places as ``weight``, and its ``patch``.
    """

    def __init__(
        self, places: DataFrame, id_col: str, radius: float, keys: Sequence[str] = ()
    ):
        self._chord = (
            2 * EARTH_RADIUS_METRES * math.sin(radius / EARTH_RADIUS_METRES / 2)
        )
        self._keys = list(keys)
        self._position = [*keys, "latitude", "longitude"]
        normalized_longitude = expr(
            "if(abs(latitude) = 90 OR longitude = -180, 180D, longitude)"
        )
        self._places = places.withColumn("longitude", normalized_longitude)
        sites = self._places.groupBy(*self._position).agg(
            F.min(id_col).alias("site"), count("*").alias("weight")
        )
        self.sites = self._tiled(materialize(self._in_space(sites)))

    def places_by_site(self) -> DataFrame:
        """Return the places with a ``site`` column added."""
        return lookup_join(
            self._places, self.sites.select(*self._position, "site"), self._position
        )

    def within_reach(self, targets: DataFrame, find_nearest: bool = False) -> DataFrame:
        """Find each site's neighbours within the radius among ``targets``, a subset of ``sites``.

        Each row is a partial result from :func:`compare_tiles` for one target tile and should be
        aggregated immediately. A site matches itself, but is never its own nearest neighbour.
        """
        probes = self._bundles(self.sites, "own").withColumn(
            "cell", explode(_neighbour_cells())
        )
        target_cell = expr(_grid_cell_expr("other", (0, 0, 0)))
        target_tiles = self._bundles(targets, "other").withColumn("cell", target_cell)
        pairs = lookup_join(
            probes, target_tiles, [*self._keys, "cell"], "inner", _HOT_CELL_TILES
        )

        min_dist = _euclidean_norm(
            greatest(*_bbox_offsets(axis, "low", "high"), lit(0.0)) for axis in "xyz"
        )
        max_dist = _euclidean_norm(
            greatest(*_bbox_offsets(axis, "high", "low")) for axis in "xyz"
        )
        can_collapse = max_dist < self._chord - TOLERANCE_METRES
        if find_nearest:
            # A tile farther away than the probe tile's diagonal cannot hold a nearest neighbour.
            diagonal = _euclidean_norm(
                expr(f"own.high_{axis} - own.low_{axis}") for axis in "xyz"
            )
            can_collapse &= (size("own.sites") > 1) & (
                min_dist > diagonal + TOLERANCE_METRES
            )
        collapsed = array(
            col("other.sites")[0].withField("weight", col("other.weight"))
        )
        candidates = pairs.filter(min_dist <= self._chord + TOLERANCE_METRES).select(
            col("own.sites").alias("own"),
            when(can_collapse, collapsed).otherwise(col("other.sites")).alias("other"),
            to_json("other.patch").alias("other_patch"),
        )
        return compare_tiles(candidates, self._chord, find_nearest)

    def _in_space(self, sites: DataFrame) -> DataFrame:
        """Add Cartesian coordinates in metres, the patch, and the Z-order value within the patch.

        A patch is a cube whose diagonal is shorter than the chord of the search radius.
        """
        parallel_radius = f"{EARTH_RADIUS_METRES} * cos(radians(latitude))"
        points = sites.selectExpr(
            "*",
            f"{parallel_radius} * cos(radians(longitude)) AS x",
            f"{parallel_radius} * sin(radians(longitude)) AS y",
            f"{EARTH_RADIUS_METRES} * sin(radians(latitude)) AS z",
        )
        quantized = {
            a: f"floor({a} * {2 ** (_CURVE_BITS + 1) / self._chord}D)" for a in "xyz"
        }
        patch_fields = ", ".join(
            f"shiftright({coord}, {_CURVE_BITS}) AS {a}"
            for a, coord in quantized.items()
        )
        # Interleave bits: parsing binary digits as octal leaves two bits free for the other axes.
        z_order = " + ".join(
            f"shiftleft(bigint(conv(bin(pmod({coord}, {1 << _CURVE_BITS})), 8, 10)), {bit})"
            for bit, coord in enumerate(quantized.values())
        )
        return points.selectExpr(
            "*", f"struct({patch_fields}) AS patch", f"{z_order} AS curve"
        )

    def _tiled(self, sites: DataFrame) -> DataFrame:
        keys = [*self._keys, "patch"]
        if sites.groupBy(*keys).count().filter(col("count") > TILE_SITES).isEmpty():
            return sites.withColumn("tile", lit(0))
        numbered = OrderedSlices(sites, keys, ["curve", "site"]).running_sums(
            sites, nth=lit(1)
        )
        return materialize(
            numbered.withColumn("tile", expr(f"(nth - 1) DIV {TILE_SITES}"))
        )

    def _bundles(self, sites: DataFrame, name: str) -> DataFrame:
        """Return one row per tile: the keys and a struct of its sites, weight and bounding box."""
        tile_keys = [*self._keys, "patch", "tile"]
        site = "struct(site, weight, latitude, longitude, x, y, z)"
        bbox = ", ".join(
            f"min({axis}) AS low_{axis}, max({axis}) AS high_{axis}" for axis in "xyz"
        )
        fields = f"patch, sort_array(collect_list({site})) AS sites, sum(weight) AS weight, {bbox}"
        partitioned = sites.repartition(task_count(sites.sparkSession), *tile_keys)
        tiles = partitioned.groupBy(*tile_keys).agg(
            expr(f"struct({fields})").alias(name)
        )
        return tiles.select(*self._keys, name)


def _euclidean_norm(components: Iterable[Column]) -> Column:
    return sqrt(sum(component**2 for component in components))


def _bbox_offsets(axis: str, to_bound: str, from_bound: str) -> list[Column]:
    """Return offsets along ``axis`` from each tile's ``from_bound`` to the other's ``to_bound``."""
    sides = itertools.permutations(("own", "other"))
    return [
        expr(f"{dst}.{to_bound}_{axis} - {src}.{from_bound}_{axis}")
        for dst, src in sides
    ]


def _grid_cell_expr(tile: str, offsets: Sequence[int]) -> str:
    """Return SQL for the 4x4x4-patch grid cell holding the tile's patch shifted by ``offsets``."""
    axes = [
        f"shiftright({tile}.patch.{a} + {offset}, 2) AS {a}"
        for a, offset in zip("xyz", offsets)
    ]
    return f"struct({', '.join(axes)})"


def _neighbour_cells() -> Column:
    """Return the grid cells to search: two per axis, since the radius spans two patches."""
    corners = itertools.product((-2, 2), repeat=3)
    return expr(
        f"array({', '.join(_grid_cell_expr('own', corner) for corner in corners)})"
    )
