"""Buildings in relation to the buildings near them: repeated detections and built-up areas."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, shiftleft, shiftright, struct

from zonemeter import defaults
from zonemeter.functions.footprints import meets_confidence_threshold
from zonemeter.functions.geo import (
    POSITION_COLUMNS,
    distance_metres,
    has_valid_coordinates,
)
from zonemeter.functions.numeric import nan_to_null
from zonemeter.plans.components import connected_components
from zonemeter.plans.joins import lookup
from zonemeter.plans.lineage import materialize
from zonemeter.plans.neighbours import MAX_POINTS_PER_CELL, Grid, find_neighbours

# Cells this many radii wide let most circles touch only one of them.
_RADII_PER_CELL = 8
# Links are gathered in squares of 2**7 cells a side before they are followed across the cluster.
_LOCALITY_BITS = 7


def find_duplicate_footprints(
    buildings: DataFrame, radius_m: float = 2.0, cell_points: int = MAX_POINTS_PER_CELL
) -> DataFrame:
    """The buildings that a better detection within ``radius_m`` outranks, and the best such detection.

    Higher confidence ranks first, a missing one last, and ties go to the smaller id. Buildings on the
    same spot are searched as one, so a pile of copies costs no more than a single building.
    """
    confidence = nan_to_null(col("confidence"))
    rank = struct(
        confidence.isNull().alias("unscored"),
        (-confidence).alias("doubt"),
        "building_id",
        *POSITION_COLUMNS,
    )
    placed = buildings.filter(has_valid_coordinates())
    sites = materialize(
        placed.groupBy(*POSITION_COLUMNS).agg(
            count("*").alias("n"), F.min(rank).alias("best")
        )
    )
    grid = Grid(radius_m * _RADII_PER_CELL)
    summary = {"n": F.sum("n"), "best": F.min("best")}
    probes = grid.probes(sites.select(*POSITION_COLUMNS), radius_m)
    surroundings = (
        find_neighbours(probes, sites, grid, radius_m, summary, cell_points=cell_points)
        .groupBy(*(col(f"from_{axis}").alias(axis) for axis in POSITION_COLUMNS))
        .agg(*(how.alias(name) for name, how in summary.items()))
        .filter(col("n") > 1)
    )
    distance = distance_metres(
        *map(col, (*POSITION_COLUMNS, "best.latitude", "best.longitude"))
    )
    return (
        lookup(placed, surroundings, POSITION_COLUMNS)
        .filter(col("building_id") != col("best.building_id"))
        .select(
            "building_id",
            col("best.building_id").alias("better_id"),
            distance.alias("distance_m"),
            (col("n") - 1).alias("n_near"),
        )
    )


def _cell_id() -> Column:
    return col("row") * 2**32 + col("column")


def cluster_buildings(
    buildings: DataFrame,
    link_m: float = 25.0,
    confidence_min: float = defaults.TRUSTED_CONFIDENCE,
    cell_points: int = MAX_POINTS_PER_CELL,
) -> DataFrame:
    """Each building's cluster: all buildings joined to it by chains of steps of at most ``link_m``.

    Grid cells are so small that the buildings of one are always linked. The graph is therefore one of
    cells, with an edge wherever a single pair of buildings bridges two of them.
    """
    if link_m < 0.1:
        raise ValueError("link_m must be at least 0.1 for cells to have distinct ids")
    grid = Grid(link_m / math.sqrt(2) * (1 - 1e-6))
    placed = (
        buildings.filter(
            meets_confidence_threshold(confidence_min) & has_valid_coordinates()
        )
        .withColumns(grid.cell())
        .select("building_id", *POSITION_COLUMNS, _cell_id().alias("a"))
    )
    sites = materialize(placed.drop("building_id").distinct())
    probes = (
        grid.probes(sites, link_m)
        .withColumn("b", _cell_id())
        .filter(col("a") < col("b"))
    )
    bridges = find_neighbours(
        probes,
        sites.drop("a"),
        grid,
        link_m,
        one_find_per=["a", "b"],
        cell_points=cell_points,
    )
    place = struct(
        shiftright("a", 32 + _LOCALITY_BITS),
        shiftright(shiftleft("a", 32), 32 + _LOCALITY_BITS),
    )
    components = connected_components(bridges.select("a", "b").distinct(), place).toDF(
        "a", "component"
    )
    labelled = materialize(
        lookup(placed, components, ["a"], "left").select(
            "building_id", coalesce("component", "a").alias("component")
        )
    )
    clusters = labelled.groupBy("component").agg(
        F.min("building_id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return lookup(labelled, clusters, ["component"]).drop("component")
