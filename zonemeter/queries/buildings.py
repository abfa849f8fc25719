"""Queries about buildings and zones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, rint

from zonemeter import defaults
from zonemeter.jobs import land_cover, training, zone_statistics
from zonemeter.operators import coverage, grids, neighbourhoods, spacing, zonal, zones
from zonemeter.sources.deliveries import parse_delivery, parse_outlines
from zonemeter.sources.table_folder import TableFolder
from zonemeter.sources.tables import read_table, read_tables

REPORTED_THRESHOLDS = (defaults.CONFIDENCE_MIN, defaults.TRUSTED_CONFIDENCE)


def _read_buildings_and_zones(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "buildings", "zones")


def _resolve_thresholds(confidence_min: float | None) -> tuple[float, ...]:
    return REPORTED_THRESHOLDS if confidence_min is None else (confidence_min,)


def q1_count(
    spark: SparkSession, data_dir: str, confidence_min: float | None = None
) -> DataFrame:
    """Count buildings per zone, for all and for high-confidence detections, or at a given threshold."""
    return zonal.count_buildings(
        *_read_buildings_and_zones(spark, data_dir), _resolve_thresholds(confidence_min)
    )


def q2_area(
    spark: SparkSession, data_dir: str, confidence_min: float | None = None
) -> DataFrame:
    """Compute mean and total footprint area per zone, for all and for high-confidence detections, or at a given threshold."""
    return zonal.compute_footprint_areas(
        *_read_buildings_and_zones(spark, data_dir), _resolve_thresholds(confidence_min)
    )


def q3_density(
    spark: SparkSession, data_dir: str, confidence_min: float | None = None
) -> DataFrame:
    """Compute each zone's buildings per square km, for all and for high-confidence detections, or at a given threshold."""
    return zonal.compute_building_densities(
        *_read_buildings_and_zones(spark, data_dir), _resolve_thresholds(confidence_min)
    )


def q5_histogram(
    spark: SparkSession, data_dir: str, bins: int = defaults.BINS
) -> DataFrame:
    """Compute an equal-width histogram of confidence scores per zone, with five bins by default."""
    return zonal.confidence_histogram(*_read_buildings_and_zones(spark, data_dir), bins)


def zone_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List zone dimensions, flagging degenerate, inverted and duplicate bounding boxes."""
    return zones.zone_catalog(read_table(spark, data_dir, "zones"))


def zone_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's name, area and building count, regardless of confidence."""
    return zones.zone_census(*_read_buildings_and_zones(spark, data_dir))


def filter_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-confidence buildings in zone Z1."""
    return zones.extract_zone(
        *_read_buildings_and_zones(spark, data_dir), "Z1", defaults.TRUSTED_CONFIDENCE
    ).drop("tile")


def assign_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join buildings to the zones that contain them."""
    return zones.assign_zones(*_read_buildings_and_zones(spark, data_dir))


def zone_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table of zone statistics at each whole-percent confidence threshold."""
    statistics = zonal.threshold_statistics(
        *_read_buildings_and_zones(spark, data_dir),
        [percent / 100 for percent in range(100)]
    )
    percent = rint(col("confidence_min") * 100).cast("int").alias("threshold_pct")
    sweep = statistics.select(
        "zone_id", percent, "n", "total_area", "avg_area", "density"
    )
    return TableFolder.scratch(spark, "lookup").publish("threshold_sweep", sweep)


def zone_histogram_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table of zone histograms for each bin count that clients request."""
    return TableFolder.scratch(spark, "lookup").publish(
        "histograms",
        zonal.compute_histograms(*_read_buildings_and_zones(spark, data_dir)),
    )


def zone_density_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by density of high-confidence buildings."""
    return zonal.rank_zones_by_density(*_read_buildings_and_zones(spark, data_dir))


def zone_footprint_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's footprint area quantiles and its five largest buildings."""
    return zonal.footprint_quantiles(*_read_buildings_and_zones(spark, data_dir))


def zone_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of intersecting zones and what summing their statistics would double-count."""
    return coverage.zone_overlaps(*_read_buildings_and_zones(spark, data_dir))


def zone_overlap_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of overlapping zones, whose building counts can be summed without double-counting."""
    return coverage.overlap_groups(*_read_buildings_and_zones(spark, data_dir))


def nearest_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest zone within five kilometres for each building outside all zones."""
    return coverage.nearest_zones(*_read_buildings_and_zones(spark, data_dir))


def tile_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each map tile's data is invalid, duplicated or outside all zones."""
    return coverage.tile_quality(*_read_buildings_and_zones(spark, data_dir))


def density_grid_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a density grid of all buildings at four zoom levels."""
    return grids.build_density_pyramid(read_table(spark, data_dir, "buildings"))


def adaptive_zone_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively split zones into quadrants of at most 100 buildings."""
    return grids.split_crowded_zones(*_read_buildings_and_zones(spark, data_dir))


def duplicate_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicates: detections with a higher-ranked detection within two metres."""
    return neighbourhoods.find_duplicate_footprints(
        read_table(spark, data_dir, "buildings")
    )


def building_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster high-confidence buildings into built-up areas, linking those at most 25 metres apart."""
    return neighbourhoods.cluster_buildings(read_table(spark, data_dir, "buildings"))


def zone_building_spacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the nearest-neighbour distances of each zone's buildings."""
    return spacing.zone_spacings(*_read_buildings_and_zones(spark, data_dir))


def merge_building_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a new delivery into the stored zone statistics and return the result."""
    buildings, zones_df = _read_buildings_and_zones(spark, data_dir)
    output = TableFolder.scratch(spark, "zone-statistics")
    zone_statistics.start(buildings, zones_df, output)
    zone_statistics.merge_delivery(
        parse_delivery(read_table(spark, data_dir, "building_lines")), zones_df, output
    )
    return zone_statistics.current(output)


def zone_built_cover(
    spark: SparkSession, data_dir: str, confidence_min: float = defaults.CONFIDENCE_MIN
) -> DataFrame:
    """Measure how much of each zone the delivered building outlines cover, clipped to the zone's bounds."""
    lines, zones_df = read_tables(spark, data_dir, "building_lines", "zones")
    return land_cover.measure_built_cover(
        parse_outlines(lines),
        zones_df,
        TableFolder.scratch(spark, "built-cover"),
        confidence_min,
    )


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster zones into four types by density, footprint size and confidence score."""
    return training.train_zone_types(
        *_read_buildings_and_zones(spark, data_dir),
        TableFolder.scratch(spark, "zone-types")
    )
