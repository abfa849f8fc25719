"""Building statistics over computed spatial cells rather than named zones: regular grids and per-zone quadtrees."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    call_function,
    col,
    concat,
    conv,
    count,
    explode,
    floor,
    inline,
    lit,
    lpad,
    rint,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
)

from zonemeter import defaults
from zonemeter.functions.footprints import (
    TOTAL_COLUMNS,
    footprint_totals,
    meets_confidence_threshold,
    sum_totals,
)
from zonemeter.functions.geo import BOUNDS_COLUMNS, Box, Span, has_valid_coordinates
from zonemeter.functions.numeric import safe_divide
from zonemeter.operators.zone_copies import once_per_box
from zonemeter.plans.box_join import join_points_to_boxes
from zonemeter.plans.joins import lookup
from zonemeter.plans.lineage import materialize

_AXES = ("row", "column")
# Each pass counts cells down to one of these depths; only buildings in over-capacity cells enter the next pass.
_DEPTHS_PER_PASS = (2, 6, 12, 18, 24)
# A cell id uses two bits per level and must fit in a long.
_MAX_DEPTH = 31
# Upper bound on the relative floating-point error that repeated bisection can add to a cell boundary.
_BOUNDARY_TOLERANCE = 1e-13


def build_density_pyramid(
    buildings: DataFrame,
    zooms: Sequence[int] = (4, 6, 8, 10),
    confidence_min: float = defaults.TRUSTED_CONFIDENCE,
) -> DataFrame:
    """Compute building count, footprint area and density for each non-empty cell of ``1 / 2**zoom`` degrees.

    Buildings are aggregated only at the finest zoom level; coarser levels are rolled up from those cells.
    """
    max_zoom = max(zooms)
    axes = {"cell_y": "latitude", "cell_x": "longitude"}
    cells = (
        buildings.filter(
            meets_confidence_threshold(confidence_min) & has_valid_coordinates()
        )
        .groupBy(
            *(
                floor(col(coordinate) * 2.0**max_zoom).alias(axis)
                for axis, coordinate in axes.items()
            )
        )
        .agg(*footprint_totals())
    )
    ancestors = [
        struct(
            lit(zoom).alias("zoom"),
            *(shiftright(axis, max_zoom - zoom).alias(axis) for axis in axes),
        )
        for zoom in sorted(set(zooms))
    ]
    cell_size = F.pow(lit(0.5), "zoom")
    cell_bounds = Box(
        *(Span(col(axis) * cell_size, (col(axis) + 1) * cell_size) for axis in axes)
    )
    return (
        cells.select(inline(array(*ancestors)), *TOTAL_COLUMNS)
        .groupBy("zoom", *axes)
        .agg(*sum_totals())
        .select(
            "zoom",
            *axes,
            "n",
            "total_area",
            safe_divide(col("n"), cell_bounds.area_km2).alias("density"),
        )
    )


def _grid_index_by_bisection(coordinate: Column, span: Span, levels: int) -> Column:
    def bisect(state: Column, _: Column) -> Column:
        current = Span(state["low"], state["high"])
        upper = struct(
            current.middle.alias("low"),
            current.high.alias("high"),
            (state["n"] * 2 + 1).alias("n"),
        )
        lower = struct(
            current.low.alias("low"),
            current.middle.alias("high"),
            (state["n"] * 2).alias("n"),
        )
        return when(coordinate >= current.middle, upper).otherwise(lower)

    initial_state = struct(
        span.low.alias("low"), span.high.alias("high"), lit(0).cast("long").alias("n")
    )
    return aggregate(array_repeat(lit(0), levels), initial_state, bisect)["n"]


def _grid_index(coordinate: Column, span: Span, levels: int) -> Column:
    """Return the index of the cell containing ``coordinate`` after bisecting ``span`` to a depth of ``levels``.

    Uses a single division, falling back to bisection near cell boundaries, where midpoint rounding matters.
    """
    cells_per_degree = try_divide(lit(2.0**levels), span.length)
    position = (coordinate - span.low) * cells_per_degree
    is_interior = (
        F.abs(position - rint(position))
        > _BOUNDARY_TOLERANCE * span.greatest_magnitude * cells_per_degree
    )
    return when(is_interior, floor(position)).otherwise(
        _grid_index_by_bisection(coordinate, span, levels)
    )


def _ancestor_cell(levels_up: Column | int, prefix: str = "") -> dict[str, Column]:
    return {
        axis: call_function("shiftright", prefix + axis, lit(levels_up))
        for axis in _AXES
    }


def _count_by_quadtree_cell(
    points: DataFrame, capacity: int, max_depth: int
) -> DataFrame:
    """Count points by zone, ``depth``, ``row`` and ``column``, for at least all cells whose parent exceeds ``capacity``."""
    cell_keys = ["zone_id", *_AXES]
    pass_counts, start_depth = [], 0
    for end_depth in [
        *(depth for depth in _DEPTHS_PER_PASS if depth < max_depth),
        max_depth,
    ]:
        indexed_points = materialize(points).withColumns(
            _ancestor_cell(max_depth - end_depth, "finest_")
        )
        leaf_counts = indexed_points.groupBy(cell_keys).agg(count("*").alias("n"))
        depths = explode(sequence(lit(start_depth), lit(end_depth)))
        pass_counts.append(
            leaf_counts.withColumn("depth", depths).withColumns(
                _ancestor_cell(end_depth - col("depth"))
            )
        )
        points = lookup(
            indexed_points,
            leaf_counts.filter(col("n") > capacity),
            cell_keys,
            "left_semi",
        ).drop(*_AXES)
        start_depth = end_depth + 1
    return (
        reduce(DataFrame.unionByName, pass_counts)
        .groupBy("depth", *cell_keys)
        .agg(F.sum("n").alias("n"))
    )


@once_per_box
def split_crowded_zones(
    buildings: DataFrame, zones: DataFrame, capacity: int = 100, max_depth: int = 12
) -> DataFrame:
    """Split each zone into quadtree cells until they hold at most ``capacity`` buildings or reach ``max_depth``.

    ``piece`` is the cell's path: ``r`` followed by one quadrant digit per level (0 south-west, 1 south-east,
    2 north-west, 3 north-east). A building on a midpoint is assigned north or east. Empty cells are omitted.
    """
    if not 0 <= max_depth <= _MAX_DEPTH:
        raise ValueError(f"max_depth must be between 0 and {_MAX_DEPTH}")
    box, depth = Box.of(), col("depth")
    points = join_points_to_boxes(
        buildings, zones.select("zone_id", *BOUNDS_COLUMNS)
    ).select(
        "zone_id",
        _grid_index(col("latitude"), box.lat, max_depth).alias("finest_row"),
        _grid_index(col("longitude"), box.lon, max_depth).alias("finest_column"),
    )
    parent_window = Window.partitionBy("zone_id", "depth", *_ancestor_cell(1).values())
    # Parsing binary digits as base 4 spreads the bits so the two axes can be interleaved into a Morton code.
    row_bits, column_bits = (conv(F.bin(axis), 4, 10).cast("long") for axis in _AXES)
    cell_path = concat(
        lit("r"), lpad(conv(row_bits * 2 + column_bits, 10, 4), depth, "0")
    )
    return (
        _count_by_quadtree_cell(points, capacity, max_depth)
        .withColumn("in_parent", F.sum("n").over(parent_window))
        .filter((depth == 0) | (col("in_parent") > capacity))
        .filter((depth == max_depth) | (col("n") <= capacity))
        .select("zone_id", cell_path.alias("piece"), "depth", "n")
    )
