"""Exact nearest-neighbour distance for every site, with no limit on search radius or site density.

Sites are sorted in Z-order and split into bounded-size blocks, so dense areas are spread over many tasks. The nearest
neighbour within a block gives an upper bound on each distance. Blocks are then split into tiles with non-overlapping
bounding boxes, and a site is searched against another tile only if its search radius intersects that tile.
"""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    nullif,
    pmod,
    sequence,
    xxhash64,
)

from zonemeter.functions.geo import (
    BOUNDS_COLUMNS,
    METRES_PER_DEGREE,
    POSITION_COLUMNS,
    Box,
    Span,
)
from zonemeter.plans.box_join import shapes_on_boxes
from zonemeter.plans.joins import lookup
from zonemeter.plans.lineage import materialize

SITES_PER_BLOCK = 1 << 16

_SITES_PER_LEAF = 8
_MAX_BUFFERED_PAIRS = 1 << 16
# Sites more than this many degrees apart on either axis never share a Morton code.
_MORTON_RESOLUTION_DEGREES = 1e-6
# Shifts and masks that move bit i of a 32-bit integer to position 2i.
_BIT_INTERLEAVE_MASKS = {
    16: 0x0000FFFF0000FFFF,
    8: 0x00FF00FF00FF00FF,
    4: 0x0F0F0F0F0F0F0F0F,
    2: 0x3333333333333333,
    1: 0x5555555555555555,
}

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _distance_lower_bound(
    points: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return a lower bound on the planar distance in degrees from points to boxes, exact if a box is a point."""
    gaps = np.maximum(np.maximum(low - points, points - high), 0)
    latitudes = points[..., 0]
    max_abs_mid_lat = (
        np.maximum(np.abs(latitudes + low[..., 0]), np.abs(latitudes + high[..., 0]))
        / 2
    )
    return np.hypot(gaps[..., 0], gaps[..., 1] * np.cos(np.radians(max_abs_mid_lat)))


class _KDTree:
    """A k-d tree in which node ``i`` has children ``2i`` and ``2i + 1``. Leaves are padded with repeated sites."""

    def __init__(self, sites: np.ndarray):
        nodes = np.resize(
            sites, (1, max(_SITES_PER_LEAF, 1 << (len(sites) - 1).bit_length()), 2)
        )
        self._boxes = [(nodes.min(axis=1), nodes.max(axis=1))]
        while (half := nodes.shape[1] // 2) >= _SITES_PER_LEAF:
            low, high = self._boxes[-1]
            split_axis_coords = np.take_along_axis(
                nodes, (high - low).argmax(axis=1)[:, None, None], axis=2
            )
            nodes = np.take_along_axis(
                nodes, split_axis_coords.argpartition(half, axis=1), axis=1
            ).reshape(-1, half, 2)
            self._boxes.append((nodes.min(axis=1), nodes.max(axis=1)))
        self._leaves = nodes

    def _to_nodes(
        self, points: np.ndarray, level: int, nodes: np.ndarray
    ) -> np.ndarray:
        return _distance_lower_bound(
            points, *(corner[nodes] for corner in self._boxes[level])
        )

    def _within_leaves(self, points: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        points = points[:, None]
        sites = self._leaves[leaves]
        return _distance_lower_bound(points, sites, sites).min(
            axis=1, where=(points != sites).any(axis=2), initial=np.inf
        )

    def nearest(self, points: np.ndarray) -> np.ndarray:
        """Return each point's distance to the nearest non-coincident site, by greedy descent then branch and bound."""
        leaves, depth = np.zeros(len(points), np.int64), len(self._boxes) - 1
        stack = [(0, np.arange(len(points)), leaves)]
        for level in range(1, depth + 1):
            left, right = (
                self._to_nodes(points, level, 2 * leaves + side) for side in (0, 1)
            )
            leaves = 2 * leaves + (right < left)
        min_distances = self._within_leaves(points, leaves)
        while stack:
            level, query_ids, nodes = stack.pop()
            is_candidate = (
                self._to_nodes(points[query_ids], level, nodes)
                < min_distances[query_ids]
            )
            query_ids, nodes = query_ids[is_candidate], nodes[is_candidate]
            if level == depth:
                np.minimum.at(
                    min_distances,
                    query_ids,
                    self._within_leaves(points[query_ids], nodes),
                )
            elif len(nodes) > _MAX_BUFFERED_PAIRS:
                stack += [(level + 1, query_ids, 2 * nodes + side) for side in (0, 1)]
            else:
                stack.append(
                    (
                        level + 1,
                        np.tile(query_ids, 2),
                        np.concatenate([2 * nodes, 2 * nodes + 1]),
                    )
                )
        return min_distances


def _to_position_array(rows: pa.Table) -> np.ndarray:
    return np.column_stack([rows[axis].to_numpy() for axis in POSITION_COLUMNS])


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], block_sites: int
) -> Iterator[pa.Table]:
    """Yield blocks of ``block_sites`` rows, merging any remainder into the last block so its sites are not isolated."""
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        while sum(map(len, buffer)) >= 2 * block_sites:
            rows = pa.Table.from_batches(buffer)
            yield rows[:block_sites]
            buffer = rows[block_sites:].to_batches()
    if buffer:
        yield pa.Table.from_batches(buffer)


def _build_tiles(
    block_sites: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each block into tiles: subtrees off the path to its first or last Morton code, so no other block overlaps them."""
    for block in _iter_blocks(batches, block_sites):
        positions, codes = _to_position_array(block), block["_code"].to_numpy()
        sites = block.drop_columns("_code").append_column(
            "_degrees", [_KDTree(positions).nearest(positions)]
        )
        branch_levels = (
            np.searchsorted(1 << np.arange(63), codes ^ boundary_code, side="right")
            for boundary_code in (codes[0], codes[-1])
        )
        split_offsets = (
            np.flatnonzero(np.diff(next(branch_levels)) | np.diff(next(branch_levels)))
            + 1
        )
        tiles = pa.ListArray.from_arrays(
            [0, *split_offsets, len(block)], sites.to_struct_array().combine_chunks()
        )
        yield pa.record_batch({"sites": tiles})


def _search_tile(tile: pa.Table, seekers: pa.Table) -> pa.Table:
    sites = pa.Table.from_struct_array(tile["sites"][0].values)
    return seekers.select(POSITION_COLUMNS).append_column(
        "_found",
        [_KDTree(_to_position_array(sites)).nearest(_to_position_array(seekers))],
    )


def _sort_by_z_order(sites: DataFrame) -> DataFrame:
    axes = {
        "_north": (col("latitude") + 90) / 180,
        "_east": (col("longitude") + 180) / 360,
    }
    encoded = sites.withColumns(
        {name: floor(fraction * (2**31 - 1)) for name, fraction in axes.items()}
    )
    for shift, mask in _BIT_INTERLEAVE_MASKS.items():
        encoded = encoded.withColumns(
            {
                name: expr(f"({name} | shiftleft({name}, {shift})) & {mask}")
                for name in axes
            }
        )
    return encoded.select(*sites.columns, expr("2 * _east + _north AS _code")).orderBy(
        "_code", *POSITION_COLUMNS
    )


def with_nearest_distance(
    sites: DataFrame, block_sites: int = SITES_PER_BLOCK
) -> DataFrame:
    """Add ``metres``: the ``distance_metres`` from each site to its nearest neighbour, or null if it has none.

    Sites must have distinct, valid coordinates. A task holds fewer than ``2 * block_sites`` sites at a time.
    """
    site_type = sites.withColumn("_degrees", lit(0.0)).schema.simpleString()
    tiles = _sort_by_z_order(sites).mapInArrow(
        partial(_build_tiles, block_sites), f"sites array<{site_type}>"
    )
    extent = Box(
        *(
            Span(array_min(f"sites.{axis}"), array_max(f"sites.{axis}"))
            for axis in POSITION_COLUMNS
        )
    )
    tiles = materialize(
        tiles.select(
            "sites", monotonically_increasing_id().alias("tile"), *extent.columns()
        )
    )
    local_distances = tiles.select(inline("sites"))

    tile_box = Box.of()
    search_box = Box.at(*map(col, POSITION_COLUMNS)).with_reach(col("_degrees"))
    # Only a tile with a single Morton code can overlap another, as a block boundary may split sites sharing that code.
    is_local_search = tile_box.holds(search_box) & (
        greatest(tile_box.lat.length, tile_box.lon.length) > _MORTON_RESOLUTION_DEGREES
    )
    boundary_sites = tiles.select(
        col("tile").alias("_home"), *BOUNDS_COLUMNS, inline("sites")
    ).filter(~is_local_search)
    boundary_sites = materialize(
        boundary_sites.select("_home", *POSITION_COLUMNS, *search_box.columns())
    )
    queries = shapes_on_boxes(
        boundary_sites,
        materialize(tiles.select(col("tile").alias("_host"), *BOUNDS_COLUMNS)),
    )
    queries = materialize(
        queries.filter("_host != _home").select(
            col("_host").alias("tile"), *POSITION_COLUMNS
        )
    )
    # Salt heavily queried tiles to spread their queries over several groups.
    salt_counts = materialize(
        queries.groupBy("tile").agg(ceil(count("*") / block_sites).alias("turns"))
    )
    salted_tiles = tiles.join(salt_counts, "tile").withColumn(
        "turn", explode(sequence(lit(0), col("turns") - 1))
    )
    queries = lookup(queries, salt_counts, ["tile"]).withColumn(
        "turn", pmod(xxhash64(*POSITION_COLUMNS), "turns")
    )
    cogrouped = salted_tiles.groupBy("tile", "turn").cogroup(
        queries.groupBy("tile", "turn")
    )
    cross_tile_distances = cogrouped.applyInArrow(
        _search_tile, "latitude double, longitude double, _found double"
    )

    nearest = local_distances.join(
        cross_tile_distances.groupBy(*POSITION_COLUMNS).agg(
            F.min("_found").alias("_found")
        ),
        list(POSITION_COLUMNS),
        "left",
    )
    metres = nullif(least("_degrees", "_found") * METRES_PER_DEGREE, lit(float("inf")))
    return nearest.select(*sites.columns, metres.alias("metres"))
