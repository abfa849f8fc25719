"""Point-in-box and box intersection joins, implemented as equi-joins on a multi-resolution grid.

Each box is indexed on the finest grid where it spans at most about four cells per side, so a city block
and a province both need only a few index rows. A point probes one cell on each grid in use, and the
exact predicate is evaluated only for the boxes indexed in that cell.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    shiftright,
    size,
)

from zonemeter.functions.geo import BOUNDS_COLUMNS, Box
from zonemeter.plans.joins import BROADCAST_THRESHOLD_BYTES, estimate_row_bytes

# Cells are about 110 m wide at level 0 and grow eightfold per level, up to a hemisphere.
_MAX_CELLS_PER_DEGREE = 1024
_BITS_PER_LEVEL = 3
_NUM_LEVELS = 7
_CELLS_PER_SIDE = 4
# Coordinates are clamped to this many degrees, so invalid values cannot overflow a cell id.
_EXTENT_DEGREES = 512
_CELLS_PER_AXIS = 2 * _EXTENT_DEGREES * _MAX_CELLS_PER_DEGREE + 1

_SIZE_RATIO_SQL = f"greatest(lat_max - lat_min, lon_max - lon_min) * {_MAX_CELLS_PER_DEGREE // _CELLS_PER_SIDE}"
_LEVEL_SQL = f"int(ceil(least(log2(greatest({_SIZE_RATIO_SQL}, 1)) / {_BITS_PER_LEVEL}, {_NUM_LEVELS - 1})))"


def _grid_index_sql(degrees: str) -> str:
    """Return SQL for the grid row or column of a coordinate at ``_level``."""
    finest_index = f"floor(greatest(least({degrees}, {_EXTENT_DEGREES}), -{_EXTENT_DEGREES}) * {_MAX_CELLS_PER_DEGREE})"
    return f"shiftright({finest_index}, _level * {_BITS_PER_LEVEL})"


def _covered_grid_indices(axis: str) -> Column:
    """Return the grid rows (``lat``) or columns (``lon``) that a box intersects at ``_level``."""
    return expr(
        f"sequence({_grid_index_sql(axis + '_min')}, {_grid_index_sql(axis + '_max')})"
    )


def _cell(row: str, column: str) -> Column:
    return expr(f"({row} * {_CELLS_PER_AXIS} + {column}) * {_NUM_LEVELS} + _level")


def _with_grid_level(boxes: DataFrame) -> DataFrame:
    """Drop boxes that cannot contain a point and add the grid ``_level`` to the rest."""
    return boxes.filter(Box.of().is_proper).withColumn("_level", expr(_LEVEL_SQL))


def _index_by_cell(boxes: DataFrame) -> DataFrame:
    return (
        boxes.withColumn("_row", explode(_covered_grid_indices("lat")))
        .withColumn("_column", explode(_covered_grid_indices("lon")))
        .select(*boxes.columns, _cell("_row", "_column").alias("_cell"))
    )


def _collect_grid_stats(boxes: DataFrame) -> list[Row]:
    """Collect the index size and envelope of each grid in use, at most one row per level."""
    return (
        boxes.groupBy("_level")
        .agg(
            F.sum(
                estimate_row_bytes(boxes)
                * size(_covered_grid_indices("lat"))
                * size(_covered_grid_indices("lon"))
            ).alias("index_bytes"),
            expr(
                "array(min(lat_min), max(lat_max), min(lon_min), max(lon_max)) AS envelope"
            ),
        )
        .collect()
    )


def _group_grids_by_join_strategy(
    boxes: DataFrame, broadcast_bytes: int
) -> dict[str, list[Row]]:
    grids_by_strategy: dict[str, list[Row]] = {}
    total_bytes = 0
    for grid in sorted(_collect_grid_stats(boxes), key=lambda grid: grid.index_bytes):
        total_bytes += grid.index_bytes
        grids_by_strategy.setdefault(
            "broadcast" if total_bytes <= broadcast_bytes else "merge", []
        ).append(grid)
    return grids_by_strategy


def _probe_grids(
    points: DataFrame, boxes: DataFrame, grids: Sequence[Row], strategy: str
) -> DataFrame:
    lat_mins, lat_maxes, lon_mins, lon_maxes = zip(
        *(grid.envelope for grid in grids), strict=True
    )
    levels = ", ".join(sorted(str(grid["_level"]) for grid in grids))
    # Literal bounds are pushed down to the Parquet scan; bounds in a join condition are not.
    return (
        points.filter(col("latitude").between(min(lat_mins), max(lat_maxes)))
        .filter(col("longitude").between(min(lon_mins), max(lon_maxes)))
        .withColumn("_level", expr(f"explode(array({levels}))"))
        .withColumn(
            "_cell", _cell(_grid_index_sql("latitude"), _grid_index_sql("longitude"))
        )
        .join(
            _index_by_cell(boxes.filter(f"_level IN ({levels})")).hint(strategy),
            "_cell",
        )
        .filter(
            "latitude >= lat_min AND latitude <= lat_max AND longitude >= lon_min AND longitude <= lon_max"
        )
        .drop("_cell", "_level")
    )


def join_points_to_boxes(
    points: DataFrame,
    boxes: DataFrame,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Join each point to every box that contains it, keeping the columns of both inputs.

    Grids are broadcast, smallest first, while their total measured size fits in ``broadcast_bytes``,
    which avoids shuffling the points. The remaining grids use a sort-merge join on the cell id, where
    adaptive query execution (AQE) splits skewed partitions.
    """
    levelled_boxes = _with_grid_level(boxes)
    if not (
        grids_by_strategy := _group_grids_by_join_strategy(
            levelled_boxes, broadcast_bytes
        )
    ):
        null_box_columns = {
            field.name: lit(None).cast(field.dataType) for field in boxes.schema
        }
        return points.filter(lit(False)).withColumns(null_box_columns)
    matches = [
        _probe_grids(points, levelled_boxes, grids, strategy)
        for strategy, grids in grids_by_strategy.items()
    ]
    return reduce(DataFrame.unionByName, matches)


def _collect_distinct_levels(boxes: DataFrame) -> list[int]:
    return sorted(level for (level,) in boxes.select("_level").distinct().collect())


def _replicate_to_coarser_levels(
    boxes: DataFrame, levels: Column, native_level_col: str
) -> DataFrame:
    """Replicate each box to the ``levels`` at or above its native level, which is saved in ``native_level_col``."""
    replicated = boxes.withColumn(native_level_col, col("_level")).withColumn(
        "_level", explode(levels.cast("array<int>"))
    )
    return replicated.filter(col("_level") >= col(native_level_col))


def _intersects_in_reference_cell() -> Column:
    """Check that two boxes intersect and that ``_cell`` contains the south-west corner of their intersection."""
    corner_cell = _cell(
        _grid_index_sql("greatest(lat_min, other_lat_min)"),
        _grid_index_sql("greatest(lon_min, other_lon_min)"),
    )
    return Box.of().common(Box.of("other_")).is_proper & (col("_cell") == corner_cell)


def shapes_on_boxes(
    shapes: DataFrame,
    boxes: DataFrame,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Join each shape to every box that its ``BOUNDS_COLUMNS`` intersect. The box's bounds get the prefix ``other_``.

    A pair is matched on the coarser of its two grids, so either side may be any size. Boxes replicated from a finer
    level get a separate slot in each cell, probed only by shapes native to that grid. Otherwise one very large shape
    or box would cause all the small ones to be cross-joined in a single cell. The box grids are broadcast or shuffled
    as in ``join_points_to_boxes``. The shapes are scanned one extra time to collect their grid levels.
    """
    box_slot = expr("2 * _cell + int(_level > _box_level)")
    shape_slots = expr(
        "if(_level > _shape_level, array(2 * _cell), array(2 * _cell, 2 * _cell + 1))"
    )
    shapes = _with_grid_level(shapes)
    target_levels = array_union(
        array("_level"), lit(_collect_distinct_levels(shapes)).cast("array<int>")
    )
    boxes = _replicate_to_coarser_levels(
        _with_grid_level(boxes), target_levels, "_box_level"
    )
    matches = []
    for strategy, grids in (
        _group_grids_by_join_strategy(boxes, broadcast_bytes) or {"broadcast": []}
    ).items():
        levels = [grid["_level"] for grid in grids]
        box_index = _index_by_cell(boxes.filter(col("_level").isin(levels))).withColumn(
            "_cell", box_slot
        )
        box_index = box_index.drop("_level").withColumnsRenamed(
            {name: f"other_{name}" for name in BOUNDS_COLUMNS}
        )
        probes = _index_by_cell(
            _replicate_to_coarser_levels(shapes, lit(levels), "_shape_level")
        )
        matches.append(
            probes.withColumn("_cell", explode(shape_slots)).join(
                box_index.hint(strategy), "_cell"
            )
        )
    return (
        reduce(DataFrame.unionByName, matches)
        .withColumn("_cell", shiftright("_cell", 1))
        .filter(_intersects_in_reference_cell())
        .drop("_cell", "_level", "_shape_level", "_box_level")
    )


def find_intersecting_boxes(boxes: DataFrame, id_col: str) -> DataFrame:
    """Return each pair of intersecting boxes once, with ``first < second`` and the bounds of the intersection.

    Each box probes its native grid and the coarser ones. A pair may match in several cells, so it is
    deduplicated by keeping only the cell that contains the south-west corner of the intersection.
    """
    levelled_boxes = _with_grid_level(
        boxes.select(col(id_col).alias("id"), *BOUNDS_COLUMNS)
    )
    box_index = _index_by_cell(levelled_boxes).selectExpr(
        "_cell", *(f"{name} AS other_{name}" for name in ("id", *BOUNDS_COLUMNS))
    )
    probes = _index_by_cell(
        _replicate_to_coarser_levels(
            levelled_boxes, lit(_collect_distinct_levels(levelled_boxes)), "_own_level"
        )
    )
    intersection = Box.of().common(Box.of("other_"))
    return (
        probes.join(box_index.hint("merge"), "_cell")
        .filter("id < other_id OR (id > other_id AND _level > _own_level)")
        .filter(_intersects_in_reference_cell())
        .select(
            least("id", "other_id"), greatest("id", "other_id"), *intersection.columns()
        )
        .toDF("first", "second", *BOUNDS_COLUMNS)
    )
