"""Group mutually overlapping boxes and reduce each group to the boxes that define its outline.

Boxes that contain a common point are known to overlap without a pairwise comparison. Relative to that
point, a group has a skyline (Pareto frontier) in each of the four quadrants. Anything that intersects
the group intersects one of its skyline boxes, so the other boxes can be pruned.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    log2,
    posexplode,
    when,
)

from zonemeter.functions.geo import BOUNDS_COLUMNS, Box, Span
from zonemeter.plans.joins import lookup
from zonemeter.plans.running import running_max, running_min, with_running_aggregates


def _snap_within_span(span: Span) -> Column:
    """Return a grid-aligned value within the span, shared by most spans of similar length and position."""
    spacing = F.pow(lit(2.0), floor(log2(span.length)))
    return greatest(least(ceil(span.low / spacing) * spacing, span.high), span.low)


def with_overlap_group(boxes: DataFrame, id_col: str) -> DataFrame:
    """Add the group id ``pile``: the smallest id among the proper boxes that snap to the same anchor point."""
    box = Box.of()
    anchor = {
        "_latitude": _snap_within_span(box.lat),
        "_longitude": _snap_within_span(box.lon),
    }
    anchored = boxes.withColumns(
        {axis: when(box.is_proper, degrees) for axis, degrees in anchor.items()}
    )
    groups = anchored.groupBy(*anchor).agg(F.min(id_col).alias("pile"))
    return lookup(anchored, groups, list(anchor), "left").select(
        *boxes.columns, coalesce("pile", id_col).alias("pile")
    )


def get_covering_boxes(grouped_boxes: DataFrame, id_col: str) -> DataFrame:
    """Return a subset of each overlap group's proper boxes that covers exactly the same area as the group."""
    sort_keys = array(-col("lat_max"), col("lat_min"))
    halves = grouped_boxes.filter(Box.of().is_proper).select(
        "*", posexplode(sort_keys).alias("_half", "_inwards")
    )
    extent = {"_west": running_min("lon_min"), "_east": running_max("lon_max")}
    is_on_skyline = (
        col("_west").isNull()
        | (col("lon_min") < col("_west"))
        | (col("lon_max") > col("_east"))
    )
    return (
        with_running_aggregates(
            halves, ["pile", "_half"], ["_inwards", id_col], extent, earlier_only=True
        )
        .filter(is_on_skyline)
        .select("pile", *BOUNDS_COLUMNS)
        .distinct()
    )
