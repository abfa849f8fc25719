"""Assign buildings to zones and summarize the zones.

A zone is a bounding box with inclusive bounds. Zones may overlap, so a building can belong to several
or to none. Inverted boxes and buildings with missing coordinates never match.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, nullif, when

from zonemeter.functions.footprints import meets_confidence_threshold
from zonemeter.functions.geo import BOUNDS_COLUMNS, Box
from zonemeter.functions.numeric import nan_to_null, null_to_zero
from zonemeter.operators.zone_copies import once_per_box, with_canonical_zone_id
from zonemeter.plans.box_join import join_points_to_boxes


def compute_zone_areas(zones: DataFrame) -> DataFrame:
    return zones.select("zone_id", Box.of().area_km2.alias("area_km2"))


def zone_members(buildings: DataFrame, zones: DataFrame) -> DataFrame:
    """Return one row per building and containing zone, with its ``zone_id``. ``buildings`` may be a stream."""
    return join_points_to_boxes(
        buildings, zones.select("zone_id", *BOUNDS_COLUMNS)
    ).drop(*BOUNDS_COLUMNS)


def assign_zones(buildings: DataFrame, zones: DataFrame) -> DataFrame:
    """Return every (``building_id``, ``zone_id``) membership, with the building's zone count."""
    members = zone_members(buildings, zones).select("building_id", "zone_id")
    return members.withColumn(
        "n_zones", count("*").over(Window.partitionBy("building_id"))
    )


@once_per_box
def _count_buildings_by_zone(buildings: DataFrame, zones: DataFrame) -> DataFrame:
    return zone_members(buildings, zones).groupBy("zone_id").count()


def _build_census(counts: DataFrame, zones: DataFrame) -> DataFrame:
    return zones.join(counts, "zone_id", "left").select(
        "zone_id",
        "zone_name",
        null_to_zero("count").alias("n_buildings"),
        Box.of().area_km2.alias("area_km2"),
    )


def census_from_members(members: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute ``zone_census`` from buildings that are already assigned to zones."""
    return _build_census(members.groupBy("zone_id").count(), zones)


def zone_census(buildings: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the name, building count and area of every zone, including empty zones."""
    return _build_census(_count_buildings_by_zone(buildings, zones), zones)


def zone_catalog(zones: DataFrame) -> DataFrame:
    """Return each zone's size in kilometres, the validity of its box and the zone it duplicates, if any."""
    box = Box.of()
    shape = (
        when((box.lat.length < 0) | (box.lon.length < 0), "inverted")
        .when((box.lat.length == 0) | (box.lon.length == 0), "flat")
        .otherwise("ok")
    )
    return with_canonical_zone_id(zones).select(
        "zone_id",
        "zone_name",
        box.height_km.alias("height_km"),
        box.width_km.alias("width_km"),
        box.area_km2.alias("area_km2"),
        shape.alias("shape"),
        nullif("original", "zone_id").alias("same_box_as"),
    )


def filter_buildings_in_box(
    buildings: DataFrame, lat_min: float, lat_max: float, lon_min: float, lon_max: float
) -> DataFrame:
    """Filter buildings to one box. The literal bounds are pushed down, so Parquet skips row groups outside them."""
    return buildings.filter(
        col("latitude").between(lat_min, lat_max)
        & col("longitude").between(lon_min, lon_max)
    )


def extract_zone(
    buildings: DataFrame, zones: DataFrame, zone_id: str, confidence_min: float
) -> DataFrame:
    """Return a zone's buildings that meet ``confidence_min``, with NaN areas as null. Empty if the zone is unknown."""
    bounds = zones.filter(col("zone_id") == zone_id).select(*BOUNDS_COLUMNS).first()
    zone_buildings = (
        filter_buildings_in_box(buildings, *bounds) if bounds else buildings.limit(0)
    )
    return zone_buildings.filter(meets_confidence_threshold(confidence_min)).withColumn(
        "area_in_meters", nan_to_null(col("area_in_meters"))
    )
