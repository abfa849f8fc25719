"""Running aggregates over groups, or whole tables, that may be too large for one window partition.

Hot groups are range-partitioned into bands by their sort order. Each band gets its own window partition,
and the aggregate of the preceding bands is merged in afterwards. Rows equal to a split point form a band
in which every row has the same result, so they are salted to keep duplicates from skewing a single task.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    get,
    greatest,
    least,
    spark_partition_id,
    struct,
    when,
)

from zonemeter.plans.hot_groups import (
    BAND_ROWS,
    SplitPoints,
    max_band_count,
    find_split_points,
    group_hash,
)
from zonemeter.plans.search import with_upper_bound_index


@dataclass(frozen=True)
class RunningAggregate:
    """An input column, its aggregate function, and a function that merges two partial aggregates."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def running_max(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.min, least)


def _running_window(
    keys: Sequence[str], order_by: Sequence[str], earlier_only: bool
) -> WindowSpec:
    # Sorting on a leading hash is much faster than comparing long, similar string keys.
    window = Window.partitionBy(group_hash(keys), *keys).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, -1) if earlier_only else window


def _with_band(df: DataFrame, splits: SplitPoints) -> DataFrame:
    """Add ``_band``: odd for rows on a split point, even for rows between split points."""
    indexed = with_upper_bound_index(
        df.withColumn("_position", when(splits.is_hot, splits.position)),
        "_passed",
        col("_position"),
        splits.array,
        len(splits.points),
    )
    is_on_split = get(splits.array, col("_passed") - 1) == col("_position")
    band = col("_passed") * 2 - when(is_on_split, 1).otherwise(0)
    return indexed.withColumn("_band", band).drop("_position", "_passed")


def _compute_band_prefixes(
    hot_df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Return the exclusive (``_before``) and inclusive (``_through``) prefix aggregates per band of each hot group."""
    totals = hot_df.groupBy(*keys, "_band").agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )

    def build_prefix(earlier_only: bool) -> Column:
        window = _running_window(keys, ["_band"], earlier_only)
        return struct(
            *(
                agg.aggregate(name).over(window).alias(name)
                for name, agg in aggregates.items()
            )
        )

    return totals.select(
        *keys,
        "_band",
        build_prefix(True).alias("_before"),
        build_prefix(False).alias("_through")
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    earlier_only: bool = False,
    row_id: str | None = None,
    band_rows: int = BAND_ROWS,
) -> DataFrame:
    """Add each aggregate over the group's rows up to the current row, ascending by ``order_by`` and including ties.

    ``earlier_only`` excludes the current row, so the first row gets null; the ordering must then have
    no ties. Keys must not be null. The input is scanned up to three times, so materialize it first if it
    is the result of a shuffle. ``row_id`` makes the first scan cheap, as in ``find_split_points``.
    """
    splits = find_split_points(df, keys, order_by, band_rows, row_id)
    if not splits.points:
        window = _running_window(keys, order_by, earlier_only)
        return df.withColumns(
            {
                name: agg.aggregate(agg.value).over(window)
                for name, agg in aggregates.items()
            }
        )

    is_on_split = col("_band") % 2 == 1
    window = _running_window([*keys, "_band", "_salt"], order_by, earlier_only)
    within_band = struct(
        *(
            agg.aggregate(agg.value).over(window).alias(name)
            for name, agg in aggregates.items()
        )
    )
    split_prefix = col("_before" if earlier_only else "_through")
    merged = {
        name: when(is_on_split, split_prefix[name]).otherwise(
            agg.merge(col("_before")[name], col("_within")[name])
        )
        for name, agg in aggregates.items()
    }
    # Safe to broadcast: at most three rows per split point, and at most ``max_band_count`` split points.
    band_prefixes = broadcast(
        _compute_band_prefixes(
            _with_band(df.filter(splits.is_hot), splits), keys, aggregates
        )
    )
    return (
        _with_band(df, splits)
        .withColumn("_salt", when(is_on_split, spark_partition_id()))
        .withColumn("_within", within_band)
        .join(band_prefixes, [*keys, "_band"], "left")
        .withColumns(merged)
        .drop("_band", "_salt", "_within", "_before", "_through")
    )


def with_global_running_aggregates(
    df: DataFrame, order_by: Sequence[str], aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Apply ``with_running_aggregates`` to a whole table, splitting it into bands regardless of its size.

    Spark warns about an unpartitioned window here, but that window processes only one row per band.
    """
    return with_running_aggregates(
        df, [], order_by, aggregates, band_rows=df.count() // max_band_count(df) + 1
    )
