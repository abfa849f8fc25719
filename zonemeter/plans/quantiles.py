"""Exact quantiles in bounded memory.

Spark's ``percentile`` keeps all of a group's distinct values in one task. Here a coarse histogram finds
the *bracket* (value range) containing each target rank, oversized brackets are subdivided until they are
small enough, and only the values inside the final brackets are sorted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    log2,
    rint,
    signum,
    when,
)

from zonemeter.plans.joins import BROADCAST_THRESHOLD_BYTES, lookup, estimate_row_bytes
from zonemeter.plans.lineage import materialize_with_metrics

# Maximum number of rows in a bracket for its values to be sorted directly.
MAX_BRACKET_ROWS = 500_000

_BANDS_PER_OCTAVE = 8
_MIN_EXPONENT = -1075
_SUBDIVISIONS = 1024


def _band(value: Column) -> Column:
    """Return a log-scale band index, non-decreasing in the value. All doubles fit in under 40,000 bands."""
    magnitude = rint((log2(F.abs(value)) - _MIN_EXPONENT) * _BANDS_PER_OCTAVE)
    return coalesce(signum(value) * magnitude, lit(0.0))


def _position(probability: float) -> str:
    return f"{probability}D * (n - 1)"


def _contains_ranks_sql(probability: float) -> list[str]:
    """Return SQL predicates for whether a bracket contains the floor and the ceiling of a quantile's position."""
    return [
        f"{rounding}({_position(probability)}) BETWEEN _before AND _before + _size - 1"
        for rounding in ("floor", "ceil")
    ]


def _bracket_aggregates() -> list[Column]:
    return [
        F.sum("_weight").alias("_size"),
        count("*").alias("_rows"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    ]


def _build_coarse_brackets(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("_band")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        values.groupBy(*keys, "_band")
        .agg(*_bracket_aggregates())
        .withColumns(
            {
                "_before": F.sum("_size").over(window) - col("_size"),
                "n": F.sum("_size").over(full_window),
            }
        )
    )


def _subdivide_brackets(
    values: DataFrame, brackets: DataFrame, keys: Sequence[str], is_oversized: Column
) -> DataFrame:
    """Split oversized brackets into equal-width ranges and all others into their distinct values."""
    value = col("_value")
    low = col("_low")
    high = col("_high")
    part = when(
        is_oversized, rint((value - low) / (high - low) * _SUBDIVISIONS)
    ).otherwise(value)
    window = Window.partitionBy(*keys, "_before").orderBy("_part")
    return (
        lookup(values, brackets, [*keys, "_band"])
        .filter(value.between(low, high))
        .groupBy(*keys, "n", "_band", "_before", part.alias("_part"))
        .agg(*_bracket_aggregates())
        .repartition(*keys)
        .withColumn(
            "_before", col("_before") + F.sum("_size").over(window) - col("_size")
        )
        .drop("_part")
    )


def _interpolate_quantile(probability: float) -> Column:
    lower, upper = (
        f"max(if({predicate}, _low, NULL))"
        for predicate in _contains_ranks_sql(probability)
    )
    return expr(
        f"if({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * ({_position(probability)} % 1))"
    )


def exact_quantiles(
    samples: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    weight_col: str | None = None,
    max_bracket_rows: int = MAX_BRACKET_ROWS,
) -> DataFrame:
    """Return ``n`` and one column per entry of ``quantiles`` for each group with a non-null value.

    Quantile ``p`` is interpolated linearly at position ``p * (n - 1)`` of the sorted values. ``weight_col``
    names a column holding the frequency of each row's value. Keys must not be null, and values must not be NaN.
    The samples are scanned twice, plus once for each round of subdividing oversized brackets.
    """
    values = samples.filter(col(value_col).isNotNull()).select(
        *keys,
        col(value_col).alias("_value"),
        (col(weight_col) if weight_col else lit(1)).alias("_weight"),
        _band(col(value_col)).alias("_band"),
    )
    has_target_rank = " OR ".join(
        predicate for p in quantiles.values() for predicate in _contains_ranks_sql(p)
    )
    is_oversized = (col("_rows") > max_bracket_rows) & (col("_low") < col("_high"))
    brackets = _build_coarse_brackets(values, keys).filter(has_target_rank)
    any_oversized = True
    while any_oversized:
        brackets, metrics = materialize_with_metrics(
            brackets,
            crowded=bool_or(is_oversized),
            size=F.sum(estimate_row_bytes(brackets)),
        )
        any_oversized = metrics["crowded"]
        if (metrics["size"] or 0) <= BROADCAST_THRESHOLD_BYTES:
            brackets = broadcast(brackets)
        brackets = _subdivide_brackets(values, brackets, keys, is_oversized).filter(
            has_target_rank
        )
    return brackets.groupBy(*keys, "n").agg(
        *(
            _interpolate_quantile(probability).alias(name)
            for name, probability in quantiles.items()
        )
    )
