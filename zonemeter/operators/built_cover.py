"""Built-up area per zone, computed by clipping building outlines to zone boundaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from zonemeter.functions.geo import BOUNDS_COLUMNS, METRES_PER_DEGREE, Box, cos_degrees
from zonemeter.functions.numeric import null_to_zero, safe_divide
from zonemeter.functions.outlines import Ring
from zonemeter.operators.zone_copies import once_per_box
from zonemeter.operators.zones import compute_zone_areas
from zonemeter.plans.box_join import shapes_on_boxes
from zonemeter.plans.lineage import with_columns_evaluated_once

# Smaller intersections are slivers from outlines that barely overlap a zone.
MIN_PIECE_M2 = 0.001

_M2_PER_KM2 = 1e6


def clip_outlines_to_zones(outlines: DataFrame, zones: DataFrame) -> DataFrame:
    """Return ``zone_id`` and the intersection area ``piece_m2`` for each overlapping outline and zone.

    Outlines must have a ``Ring`` and its ``BOUNDS_COLUMNS``. Only those that cross a zone boundary are clipped.
    Degrees are converted to metres at the zone's middle latitude, as for the zone's own area. Zones with zero area
    or inverted bounds produce no rows.
    """
    ring = Ring.of()
    outline_box = Box.of()
    zone_box = Box.of("other_")
    shapes = outlines.select(
        "longitudes", "latitudes", *BOUNDS_COLUMNS, ring.area.alias("whole")
    )
    clipped_area = when(zone_box.holds(outline_box), col("whole")).otherwise(
        ring.area_inside(outline_box.common(zone_box))
    )
    candidates = shapes_on_boxes(shapes, zones.select("zone_id", *BOUNDS_COLUMNS))
    intersections = with_columns_evaluated_once(
        candidates,
        piece_m2=clipped_area * METRES_PER_DEGREE**2 * cos_degrees(zone_box.lat.middle),
    )
    return intersections.filter(col("piece_m2") >= MIN_PIECE_M2).select(
        "zone_id", "piece_m2"
    )


@once_per_box
def built_cover(outlines: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each zone's number of clipped outlines, their total area, and the percentage of the zone they cover.

    Overlapping and duplicate outlines are all counted, so coverage may exceed 100%.
    """
    intersections = clip_outlines_to_zones(outlines, zones)
    totals = intersections.groupBy("zone_id").agg(
        count("*").alias("n"), F.sum("piece_m2").alias("m2")
    )
    return (
        compute_zone_areas(zones)
        .join(totals, "zone_id", "left")
        .select(
            "zone_id",
            null_to_zero("n").alias("n_outlines"),
            null_to_zero("m2").alias("built_m2"),
            safe_divide(100 * col("m2"), col("area_km2") * _M2_PER_KM2).alias(
                "cover_pct"
            ),
        )
    )
