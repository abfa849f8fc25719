"""Nearest-neighbour distances between buildings, which show clustering that zone-level density hides."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from zonemeter import defaults
from zonemeter.functions.footprints import meets_confidence_threshold
from zonemeter.functions.geo import POSITION_COLUMNS, has_valid_coordinates
from zonemeter.operators.zone_copies import once_per_box
from zonemeter.operators.zones import zone_members
from zonemeter.plans.lineage import materialize
from zonemeter.plans.nearest import with_nearest_distance
from zonemeter.plans.quantiles import exact_quantiles


def compute_site_spacings(
    buildings: DataFrame, confidence_min: float = defaults.CONFIDENCE_MIN
) -> DataFrame:
    """Return the number of ``buildings`` meeting ``confidence_min`` at each valid position, and their ``spacing``.

    Spacing is the distance in metres to the nearest other qualifying building: 0 if they share a position,
    null if there is none.
    """
    sites = (
        buildings.filter(
            has_valid_coordinates() & meets_confidence_threshold(confidence_min)
        )
        .groupBy(*POSITION_COLUMNS)
        .count()
    )
    spacing = when(col("count") > 1, 0.0).otherwise(col("metres"))
    return with_nearest_distance(sites).select(
        *POSITION_COLUMNS, col("count").alias("buildings"), spacing.alias("spacing")
    )


@once_per_box
def zone_spacings(
    buildings: DataFrame,
    zones: DataFrame,
    confidence_min: float = defaults.CONFIDENCE_MIN,
) -> DataFrame:
    """Compute the count and the mean, exact median and maximum spacing of each zone's qualifying buildings.

    Zones where no building meets ``confidence_min`` are omitted. A nearest neighbour may lie in any zone or in none.
    """
    sites = materialize(compute_site_spacings(buildings, confidence_min))
    weight = col("buildings")
    members = materialize(zone_members(sites, zones).drop(*POSITION_COLUMNS))
    medians = exact_quantiles(
        members, ["zone_id"], "spacing", {"median_m": 0.5}, "buildings"
    ).drop("n")
    stats = members.groupBy("zone_id").agg(
        F.sum(weight).alias("n"),
        (F.sum(weight * col("spacing")) / F.sum(weight)).alias("mean_m"),
        F.max("spacing").alias("max_m"),
    )
    return stats.join(medians, "zone_id", "left").select(
        "zone_id", "n", "mean_m", "median_m", "max_m"
    )
