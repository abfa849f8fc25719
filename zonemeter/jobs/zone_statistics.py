"""Per-zone statistics, updated incrementally from new deliveries without rescanning existing buildings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from zonemeter import defaults
from zonemeter.functions.footprints import footprint_totals, meets_confidence_threshold
from zonemeter.functions.numeric import null_to_zero, safe_divide
from zonemeter.jobs.notices import warn_about_skipped_files
from zonemeter.operators.zone_copies import once_per_box
from zonemeter.operators.zones import compute_zone_areas, zone_members
from zonemeter.plans.joins import lookup
from zonemeter.plans.lineage import materialize
from zonemeter.sources.delimited import ParsedFiles
from zonemeter.sources.table_folder import TableFolder
from zonemeter.sources.tables import empty_table

STATISTICS_TABLE = "zone_statistics"
APPLIED_FILES_TABLE = "applied_files"


@once_per_box
def _totals(buildings: DataFrame, zones: DataFrame, confidence_min: float) -> DataFrame:
    zone_buildings = zone_members(
        buildings.filter(meets_confidence_threshold(confidence_min)), zones
    )
    return zone_buildings.groupBy("zone_id").agg(*footprint_totals())


def start(
    buildings: DataFrame,
    zones: DataFrame,
    output: TableFolder,
    confidence_min: float = defaults.TRUSTED_CONFIDENCE,
) -> None:
    """Initialize every zone's statistics from scratch and clear the list of applied delivery files."""
    statistics = (
        compute_zone_areas(zones)
        .join(_totals(buildings, zones, confidence_min), "zone_id", "left")
        .select(
            "zone_id",
            "area_km2",
            null_to_zero("n").alias("n_before"),
            lit(0).cast("long").alias("n_added"),
            null_to_zero("total_area").alias("total_area"),
        )
    )
    with output.commit() as commit:
        commit.replace(STATISTICS_TABLE, statistics)
        if output.has_table(APPLIED_FILES_TABLE):
            commit.replace(
                APPLIED_FILES_TABLE, output.read(APPLIED_FILES_TABLE).limit(0)
            )


def merge_delivery(
    delivery: ParsedFiles,
    zones: DataFrame,
    output: TableFolder,
    confidence_min: float = defaults.TRUSTED_CONFIDENCE,
) -> None:
    """Merge delivered buildings into the zone statistics. ``confidence_min`` must match the value passed to ``start``.

    Each file name is recorded in the same commit as its totals, so reapplying a file is a no-op.
    """
    applied_files = output.read_or(
        APPLIED_FILES_TABLE, empty_table(output.spark, "file_name string")
    )
    new_buildings = materialize(
        lookup(delivery.rows, applied_files, ["file_name"], "left_anti")
    )
    increments = _totals(new_buildings, zones, confidence_min).select(
        "zone_id", "n", col("total_area").alias("added_area")
    )
    updated_statistics = (
        output.read(STATISTICS_TABLE)
        .join(increments, "zone_id")
        .withColumn("n_added", col("n_added") + col("n"))
        .withColumn("total_area", col("total_area") + col("added_area"))
        .drop("n", "added_area")
    )
    with output.commit() as commit:
        commit.upsert(STATISTICS_TABLE, updated_statistics, ["zone_id"])
        commit.append(APPLIED_FILES_TABLE, new_buildings.select("file_name").distinct())
        commit.replace("set_aside", delivery.set_aside)
    warn_about_skipped_files(delivery)


def current(output: TableFolder) -> DataFrame:
    """Return each zone's initial, added and total building counts, with total building area and density."""
    n_after = col("n_before") + col("n_added")
    density = safe_divide(n_after, col("area_km2"))
    return output.read(STATISTICS_TABLE).select(
        "zone_id",
        "n_before",
        "n_added",
        n_after.alias("n_after"),
        "total_area",
        density.alias("density"),
    )
