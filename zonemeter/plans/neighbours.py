"""Exact fixed-radius neighbour search that avoids an all-pairs comparison in dense areas.

Points are indexed by grid cell, and each point probes the cells that its search circle intersects. Sparse
cells are compared point by point. A dense cell fully inside the circle contributes one aggregated row,
one fully outside is pruned, and one on the boundary is split into quadrants and probed again.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, floor, greatest, lit, sequence

from zonemeter.functions.geo import (
    METRES_PER_DEGREE,
    Box,
    Span,
    bounding_box,
    cos_degrees,
    equirectangular_distance,
    distance_metres,
)
from zonemeter.functions.numeric import clamp
from zonemeter.plans.joins import lookup
from zonemeter.plans.lineage import materialize

# Maximum number of points in a cell for point-by-point comparison.
MAX_POINTS_PER_CELL = 48

CELL_KEYS = ("row", "column")


@dataclass(frozen=True)
class Grid:
    """A grid of cells at most ``side_m`` metres per side. Rows nearer a pole have fewer, wider columns."""

    side_m: float

    @property
    def _rows_per_degree(self) -> float:
        return METRES_PER_DEGREE / self.side_m

    def _columns_per_degree(self, row: Column) -> Column:
        widest_latitude = Span(row, row + 1).least_magnitude / self._rows_per_degree
        return greatest(cos_degrees(widest_latitude), lit(0.0)) * self._rows_per_degree

    def cell(self, level: int = 0) -> dict[str, Column]:
        """Return a point's ``row`` and ``column`` after the cell size has been halved ``level`` times."""
        y = col("latitude") * self._rows_per_degree
        x = col("longitude") * self._columns_per_degree(floor(y))
        return {"row": floor(y * 2.0**level), "column": floor(x * 2.0**level)}

    def can_halve(self, level: int) -> bool:
        """Return whether cell indices still fit in 64 bits at the next level."""
        return 180 * self._rows_per_degree * 2.0 ** (level + 1) < 2.0**62

    def probes(self, points: DataFrame, radius_m: float) -> DataFrame:
        """Return one row per point and candidate cell, with coordinates as ``from_latitude`` and ``from_longitude``."""
        search_box = Box.at(col("latitude"), col("longitude")).with_reach(
            radius_m / METRES_PER_DEGREE
        )
        row_bounds = [
            floor(edge * self._rows_per_degree)
            for edge in (search_box.lat.low, search_box.lat.high)
        ]
        scale = self._columns_per_degree(col("row"))
        column_bounds = [
            floor(clamp(edge, -180.0, 180.0) * scale)
            for edge in (search_box.lon.low, search_box.lon.high)
        ]
        return (
            points.withColumn("row", explode(sequence(*row_bounds)))
            .withColumn("column", explode(sequence(*column_bounds)))
            .withColumnsRenamed(
                {"latitude": "from_latitude", "longitude": "from_longitude"}
            )
        )


def _distance_bounds(left: Box, right: Box) -> Span:
    """Return lower and upper bounds on ``distance_metres`` between any point in ``left`` and any in ``right``."""
    lat_delta = left.lat.minus(right.lat)
    lon_delta = left.lon.minus(right.lon)
    mean_lat = Span(
        (left.lat.low + right.lat.low) / 2, (left.lat.high + right.lat.high) / 2
    )
    nearest = equirectangular_distance(
        lat_delta.least_magnitude,
        lon_delta.least_magnitude,
        mean_lat.greatest_magnitude,
    )
    farthest = equirectangular_distance(
        lat_delta.greatest_magnitude,
        lon_delta.greatest_magnitude,
        mean_lat.least_magnitude,
    )
    return Span(METRES_PER_DEGREE * nearest, METRES_PER_DEGREE * farthest)


def _split_into_quadrants(probes: DataFrame) -> DataFrame:
    for axis in CELL_KEYS:
        probes = probes.withColumn(
            axis, explode(array(col(axis) * 2, col(axis) * 2 + 1))
        )
    return probes


def find_neighbours(
    probes: DataFrame,
    sites: DataFrame,
    grid: Grid,
    radius_m: float,
    aggregates: Mapping[str, Column] | None = None,
    one_find_per: Sequence[str] = (),
    cell_points: int = MAX_POINTS_PER_CELL,
) -> DataFrame:
    """Join ``grid.probes`` to the sites within ``radius_m``. Sites must have distinct positions.

    Each result row has the probe's columns and the ``aggregates`` columns of either one site or a group
    of sites. ``aggregates`` maps those columns to their aggregate expressions. Each site in range is in
    exactly one of a probe's rows, unless ``one_find_per`` lists probe columns: probes with the same values
    in those columns stop searching once any of them has a match.
    """
    aggregates = aggregates or {}
    probe_columns = probes.columns
    result_columns = [
        *(name for name in probe_columns if name not in CELL_KEYS),
        *aggregates,
    ]
    origin = (col("from_latitude"), col("from_longitude"))
    is_in_radius = (
        distance_metres(*origin, col("latitude"), col("longitude")) <= radius_m
    )
    cell_distance = _distance_bounds(Box.at(*origin), Box.of())
    matches_by_level = []
    for level in count():
        sites = sites.withColumns(grid.cell(level))
        dense_cells = materialize(
            sites.groupBy(*CELL_KEYS)
            .agg(
                F.count("*").alias("_sites"),
                *bounding_box(),
                *(agg.alias(name) for name, agg in aggregates.items())
            )
            .filter(col("_sites") > cell_points)
        )
        if dense_cells.isEmpty() or not grid.can_halve(level):
            matches_by_level.append(
                lookup(probes, sites, CELL_KEYS)
                .filter(is_in_radius)
                .select(result_columns)
            )
            break

        point_matches = lookup(
            probes, lookup(sites, dense_cells, CELL_KEYS, "left_anti"), CELL_KEYS
        ).filter(is_in_radius)
        dense_candidates = lookup(probes, dense_cells, CELL_KEYS).filter(
            cell_distance.low <= radius_m
        )
        cell_matches = dense_candidates.filter(cell_distance.high <= radius_m)
        matches = point_matches.select(result_columns).unionByName(
            cell_matches.select(result_columns)
        )
        pending_probes = dense_candidates.filter(cell_distance.high > radius_m).select(
            probe_columns
        )
        if one_find_per:
            matches = materialize(matches.dropDuplicates(list(one_find_per)))
            pending_probes = lookup(pending_probes, matches, one_find_per, "left_anti")
        matches_by_level.append(matches)
        pending_probes = materialize(pending_probes)
        if pending_probes.isEmpty():
            break
        probes = _split_into_quadrants(pending_probes)
        sites = materialize(
            lookup(
                sites,
                pending_probes.select(*CELL_KEYS).distinct(),
                CELL_KEYS,
                "left_semi",
            )
        )
    return reduce(DataFrame.unionByName, matches_by_level)
