"""Count the intervals strictly nested in each interval, without a pairwise join or a single task per group.

Positions are partitioned into blocks. An inner interval either ends in the outer one's last block, or starts in its
first block and ends before its last, or lies entirely in the blocks between. The first two cases are counted per
block. The third is solved recursively on (start block, end block) pairs, which are far fewer than the intervals.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from zonemeter.plans.joins import lookup
from zonemeter.plans.lineage import materialize_with_metrics

# Block size in positions, and the number of blocks merged into one at each coarser level.
POSITIONS_PER_BLOCK = 1 << 18
_COARSENING_FACTOR = 16

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def weight_inside(
    starts: np.ndarray, ends: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return, for each interval, the total weight of the intervals that start later and end earlier.

    Intervals are sorted by end, then radix-partitioned on the rank of their start, one bit at a time. Any two
    distinct starts are separated at exactly one bit, where a cumulative sum counts the later one.
    """
    order = np.lexsort([starts, ends])
    ranks = np.unique(starts, return_inverse=True)[1]
    nested_weights = np.zeros(len(order), np.int64)
    for bit in reversed(range(int(ranks.max()).bit_length())):
        prefix, is_bit_set = np.divmod(ranks[order] >> bit, 2)
        masked_weights = weights[order] * is_bit_set
        preceding_weight = np.cumsum(masked_weights) - masked_weights
        prefix_offset = np.maximum.accumulate(
            preceding_weight * (np.diff(prefix, prepend=-1) != 0)
        )
        nested_weights[order] += (preceding_weight - prefix_offset) * (1 - is_bit_set)
        order = np.concatenate([order[is_bit_set == 0], order[is_bit_set == 1]])
    return nested_weights


def _count_nested_by_block(
    intervals: DataFrame, keys: Sequence[str], block_col: str, end: str
) -> DataFrame:
    def count_nested(table: pa.Table) -> pa.Table:
        *arguments, partial_counts = (
            table[name].to_numpy() for name in ("start", end, "_weight", "nested")
        )
        return table.drop_columns("nested").append_column(
            "nested", [partial_counts + weight_inside(*arguments)]
        )

    return intervals.groupBy(*keys, block_col).applyInArrow(
        count_nested, intervals.schema.toNullable()
    )


def _with_nested_weight(
    intervals: DataFrame, keys: Sequence[str], block_positions: int
) -> DataFrame:
    blocks = {
        f"_{side}_block": expr(f"`{side}` div {block_positions}")
        for side in ("start", "end")
    }
    bucketed, metrics = materialize_with_metrics(
        intervals.withColumns({**blocks, "nested": lit(0).cast("long")}),
        widest=F.max(col("_end_block") - col("_start_block")),
    )
    max_block_span = metrics["widest"] or 0
    counts = _count_nested_by_block(bucketed, keys, "_end_block", "end")
    if max_block_span > 0:
        counts = _count_nested_by_block(counts, keys, "_start_block", "_end_block")
    if max_block_span > 1:
        pairs = (
            bucketed.groupBy(*keys, *blocks)
            .sum("_weight")
            .toDF(*keys, "start", "end", "_weight")
        )
        pair_counts = (
            _with_nested_weight(pairs, keys, _COARSENING_FACTOR)
            .drop("_weight")
            .toDF(*keys, *blocks, "_between")
        )
        counts = lookup(counts, pair_counts, [*keys, *blocks]).withColumn(
            "nested", col("nested") + col("_between")
        )
    return counts.select(*intervals.columns, "nested")


def with_nested_count(
    intervals: DataFrame,
    keys: Sequence[str],
    block_positions: int = POSITIONS_PER_BLOCK,
) -> DataFrame:
    """Add ``nested``: the number of intervals with the same keys, a greater ``start`` and a smaller ``end``.

    Both bounds must be non-negative integers, and keys must not be null. If each position starts and ends at most
    one interval, a task holds no more than ``block_positions`` intervals.
    """
    weighted = intervals.withColumn("_weight", lit(1).cast("long"))
    return _with_nested_weight(weighted, keys, block_positions).drop("_weight")
