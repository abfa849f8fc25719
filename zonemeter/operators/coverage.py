"""Zone coverage checks: buildings double-counted by overlapping zones, and buildings outside every zone."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    greatest,
    least,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from zonemeter.functions.geo import (
    BOUNDS_COLUMNS,
    KM_PER_DEGREE,
    POSITION_COLUMNS,
    Box,
    equirectangular_distance,
    has_valid_coordinates,
)
from zonemeter.functions.numeric import nan_to_null, null_to_zero
from zonemeter.operators.zone_copies import with_canonical_zone_id
from zonemeter.operators.zones import zone_members
from zonemeter.plans.box_join import find_intersecting_boxes, join_points_to_boxes
from zonemeter.plans.components import connected_components
from zonemeter.plans.joins import lookup
from zonemeter.plans.lineage import materialize
from zonemeter.plans.piles import get_covering_boxes, with_overlap_group
from zonemeter.sources.deliveries import NUMERIC_COLUMNS

# The nearest-zone search tries these fractions of the maximum radius first.
_SEARCH_RADIUS_FRACTIONS = (0.04, 0.2)
# Edges are grouped into grid cells of about 7 km before components are resolved across the cluster.
_PLACES_PER_DEGREE = 16


def zone_overlaps(buildings: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each pair of overlapping or touching zones with their shared area and shared building count.

    Buildings are pre-aggregated by the set of distinct boxes that contain them. Only those sets are exploded into
    pairs, and a set is never larger than the number of pairs that the result must contain anyway.
    """
    zones_with_canonical_id = materialize(
        with_canonical_zone_id(zones.select("zone_id", *BOUNDS_COLUMNS))
    )
    boxes = zones_with_canonical_id.filter("zone_id = original").drop("zone_id")
    position_counts = buildings.groupBy(*POSITION_COLUMNS).agg(count("*").alias("n"))
    pair_counts = (
        join_points_to_boxes(position_counts, boxes)
        .groupBy(*POSITION_COLUMNS, "n")
        .agg(sort_array(collect_list("original")).alias("holders"))
        .groupBy("holders")
        .agg(F.sum("n").alias("n"))
        .select("*", posexplode("holders").alias("place", "lower"))
        .withColumn(
            "upper", explode(F.slice("holders", col("place") + 1, size("holders")))
        )
        .groupBy("lower", "upper")
        .agg(F.sum("n").alias("count"))
    )
    zone_boxes = zones_with_canonical_id.select(
        struct("zone_id", "original").alias("zone"), *BOUNDS_COLUMNS
    )
    canonical_ids = "first.original", "second.original"
    pairs = find_intersecting_boxes(zone_boxes, "zone").withColumns(
        {"lower": least(*canonical_ids), "upper": greatest(*canonical_ids)}
    )
    return lookup(pairs, pair_counts, ["lower", "upper"], "left").select(
        col("first.zone_id").alias("zone_a"),
        col("second.zone_id").alias("zone_b"),
        Box.of().area_km2.alias("shared_km2"),
        null_to_zero("count").alias("shared_buildings"),
    )


def overlap_groups(buildings: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each zone's connected component in the overlap graph and the component's distinct building count.

    Mutually overlapping zones are first collapsed into one node (``pile``), which avoids joining them pairwise.
    """
    grouped_zones = materialize(
        with_overlap_group(zones.select("zone_id", *BOUNDS_COLUMNS), "zone_id")
    )
    covering_boxes = materialize(get_covering_boxes(grouped_zones, "zone_id"))
    edges = find_intersecting_boxes(covering_boxes, "pile").withColumnsRenamed(
        {"first": "a", "second": "b"}
    )
    grid_cell = struct(
        *(floor(col(name) * _PLACES_PER_DEGREE) for name in ("lat_min", "lon_min"))
    )
    components = materialize(
        connected_components(edges, grid_cell).toDF("pile", "component")
    )

    def with_component(df: DataFrame) -> DataFrame:
        return lookup(df, components, ["pile"], "left").withColumn(
            "component", coalesce("component", "pile")
        )

    building_counts = (
        join_points_to_boxes(
            buildings, materialize(with_component(covering_boxes).drop("pile"))
        )
        .groupBy("component")
        .agg(count_distinct("building_id").alias("n_buildings"))
    )
    groups = (
        with_component(grouped_zones)
        .groupBy("component")
        .agg(F.min("zone_id").alias("group_id"), count("*").alias("n_zones"))
        .join(building_counts, "component", "left")
    )
    return lookup(with_component(grouped_zones), groups, ["component"]).select(
        "zone_id",
        "group_id",
        "n_zones",
        null_to_zero("n_buildings").alias("n_buildings"),
    )


def _distance_to_box_km() -> Column:
    latitude = col("latitude")
    point = Box.at(latitude, col("longitude"))
    box = Box.of()
    axis_distances = (
        point.lat.minus(box.lat).least_magnitude,
        point.lon.minus(box.lon).least_magnitude,
    )
    return KM_PER_DEGREE * equirectangular_distance(*axis_distances, latitude)


def _with_nearest(
    positions: DataFrame, boxes: DataFrame, radius_km: float
) -> DataFrame:
    """Add ``nearest`` to distinct positions: the closest box within ``radius_km``, or null."""
    search_box = Box.of().with_reach(radius_km / KM_PER_DEGREE)
    nearest = (
        join_points_to_boxes(
            positions,
            boxes.select(
                "zone_id", struct(*BOUNDS_COLUMNS).alias("box"), *search_box.columns()
            ),
        )
        .select("zone_id", *POSITION_COLUMNS, "box.*")
        .withColumn("distance_km", _distance_to_box_km())
        .filter(col("distance_km") <= radius_km)
        .groupBy(*POSITION_COLUMNS)
        .agg(F.min(struct("distance_km", "zone_id")).alias("nearest"))
    )
    return positions.join(nearest, list(POSITION_COLUMNS), "left")


def nearest_zones(
    buildings: DataFrame, zones: DataFrame, max_km: float = 5.0
) -> DataFrame:
    """Return the nearest zone within ``max_km`` for each building outside all zones, or nulls if there is none.

    The search radius starts small and expands only for unmatched positions, so a building in a town is not
    compared with every zone in that town. Positions and boxes are deduplicated before the search.
    """
    boxes = materialize(
        zones.filter(Box.of().is_proper)
        .groupBy(*BOUNDS_COLUMNS)
        .agg(F.min("zone_id").alias("zone_id"))
    )
    points = buildings.filter(has_valid_coordinates()).select(
        "building_id", *POSITION_COLUMNS
    )
    zoned_ids = zone_members(points, boxes).select("building_id").distinct()
    unzoned_points = materialize(points.join(zoned_ids, "building_id", "left_anti"))
    unmatched = unzoned_points.select(*POSITION_COLUMNS).distinct()
    matches = []
    for fraction in _SEARCH_RADIUS_FRACTIONS:
        search_results = materialize(_with_nearest(unmatched, boxes, max_km * fraction))
        matches.append(search_results.filter(col("nearest").isNotNull()))
        unmatched = search_results.filter(col("nearest").isNull()).drop("nearest")
    nearest_by_position = reduce(
        DataFrame.unionByName, matches, _with_nearest(unmatched, boxes, max_km)
    )
    return lookup(unzoned_points, nearest_by_position, POSITION_COLUMNS).select(
        "building_id", "nearest.zone_id", "nearest.distance_km"
    )


def tile_quality(buildings: DataFrame, zones: DataFrame) -> DataFrame:
    """Count, per map tile, rows with invalid values, duplicate rows, and rows in no zone or in multiple zones."""

    def count_invalid(is_valid: Column) -> Column:
        return F.sum(when(is_valid, 0).otherwise(col("count")))

    quality_counts = (
        buildings.groupBy(
            "tile", *(nan_to_null(col(name)).alias(name) for name in NUMERIC_COLUMNS)
        )
        .count()
        .groupBy("tile")
        .agg(
            F.sum("count").alias("n_rows"),
            count_invalid(has_valid_coordinates()).alias("bad_position"),
            count_invalid(col("area_in_meters") > 0).alias("bad_area"),
            count_invalid(col("confidence").between(0, 1)).alias("bad_confidence"),
            F.sum(col("count") - 1).alias("n_repeats"),
        )
    )
    coverage = (
        join_points_to_boxes(
            buildings, materialize(zones.groupBy(*BOUNDS_COLUMNS).count())
        )
        .groupBy("tile", "building_id")
        .agg(F.sum("count").alias("n_zones"))
        .groupBy("tile")
        .agg(
            count("*").alias("n_zoned"),
            count_if(col("n_zones") > 1).alias("n_multi_zoned"),
        )
    )
    return quality_counts.join(coverage, "tile", "left").select(
        *quality_counts.columns,
        (col("n_rows") - null_to_zero("n_zoned")).alias("n_unzoned"),
        null_to_zero("n_multi_zoned").alias("n_multi_zoned"),
    )
