"""Approximate aggregations using fixed-size sketches, for when exact results are too expensive."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    call_function,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    rint,
    spark_partition_id,
    struct,
)

from zonemeter.functions.experiments import parse_distribution
from zonemeter.functions.numeric import nan_to_null, null_to_zero
from zonemeter.functions.outcomes import MISS
from zonemeter.operators.events import (
    answered,
    filter_with_cache_key,
    filter_valid_latency,
    filter_experiment_lines,
    filter_by_outcome,
)
from zonemeter.operators.requests import with_cache_key
from zonemeter.operators.zone_copies import once_per_box
from zonemeter.operators.zones import zone_members
from zonemeter.plans.joins import lookup

LATENCY_PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# A frequent-items sketch overestimates a count by at most this factor times (total rows / tracked items).
_FREQUENT_ITEMS_ERROR = 3.5
_MERGE_TASKS = 1024


def _approximate_quantiles(
    value: Column | str, probabilities: list[float], rank_error: float
) -> Column:
    probability_array = expr(
        f"array({', '.join(f'{probability!r}D' for probability in probabilities)})"
    )
    return percentile_approx(value, probability_array, math.ceil(1 / rank_error))


def estimate_latency_percentiles(
    lines: DataFrame,
    percentiles: Mapping[str, float] = LATENCY_PERCENTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate latency percentiles per experiment and outcome in one pass, within ``rank_error`` of the true rank."""
    estimates = _approximate_quantiles(
        "latency", list(percentiles.values()), rank_error
    )
    return (
        filter_valid_latency(answered(lines))
        .groupBy("experiment", "outcome")
        .agg(
            count("*").alias("n"),
            *(estimates[index].alias(name) for index, name in enumerate(percentiles)),
        )
    )


def key_sketches(lines: DataFrame, precision_bits: int = 13) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of each experiment's cache keys. At 13 bits the standard error is about 1.2%."""
    by_file = filter_with_cache_key(lines).groupBy("file_name")
    return filter_experiment_lines(
        by_file.agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("cache_key", precision_bits).alias("sketch"),
        )
    ).select("experiment", "n_rows", "sketch")


def estimate_distinct_keys(sketches: DataFrame) -> DataFrame:
    """Estimate distinct key counts per experiment, per traffic distribution and overall by merging ``key_sketches``."""
    experiment = col("experiment")
    groups = {
        "experiment": experiment,
        "distribution": parse_distribution(experiment),
        "all": lit("all"),
    }
    scopes = [
        struct(lit(scope).alias("scope"), name.alias("group_name"))
        for scope, name in groups.items()
    ]
    return (
        sketches.select(inline(array(*scopes)), "n_rows", "sketch")
        .groupBy("scope", "group_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("est_keys"),
        )
    )


def find_hot_keys(lines: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find the keys that cause at least ``min_share`` of all cache misses, using a frequent-items sketch.

    The estimation error is below a quarter of ``min_share`` and the reporting cutoff is three quarters of
    it, so there are no false negatives and no key with less than half of ``min_share`` is returned.
    """
    max_error = min_share / 4
    max_tracked = lit(math.ceil(_FREQUENT_ITEMS_ERROR / max_error))
    top_k = lit(math.ceil(2 / min_share))
    # Merge the per-task sketches in two stages so that no single task merges them all. The second stage
    # is also grouped, because an ungrouped ``approx_top_k_combine`` fails on an empty partition.
    return (
        filter_by_outcome(filter_with_cache_key(lines), MISS)
        .groupBy(spark_partition_id() % _MERGE_TASKS)
        .agg(
            call_function("approx_top_k_accumulate", "cache_key", max_tracked).alias(
                "sketch"
            ),
            count("*").alias("n"),
        )
        .groupBy(lit("all"))
        .agg(
            call_function("approx_top_k_combine", "sketch", max_tracked).alias(
                "sketch"
            ),
            F.sum("n").alias("n_total"),
        )
        .select(
            inline(call_function("approx_top_k_estimate", "sketch", top_k)), "n_total"
        )
        .toDF("cache_key", "est_misses", "n_total")
        .filter(col("est_misses") / col("n_total") >= min_share - max_error)
    )


@once_per_box
def confidence_summaries(
    buildings: DataFrame, zones: DataFrame, points: int = 100
) -> DataFrame:
    """Summarize each zone's scores as a count (``n_scored``) and ``points`` evenly spaced approximate quantiles."""
    confidence = nan_to_null(col("confidence"))
    quantiles = _approximate_quantiles(
        confidence, [(index + 0.5) / points for index in range(points)], 0.2 / points
    )
    by_zone = zone_members(buildings, zones).groupBy("zone_id")
    summaries = by_zone.agg(count(confidence).alias("n"), quantiles.alias("points"))
    return zones.join(summaries, "zone_id", "left").select(
        "zone_id", null_to_zero("n").alias("n_scored"), "points"
    )


def estimate_counts(requests: DataFrame, summaries: DataFrame) -> DataFrame:
    """Estimate the result of each distinct count request using only ``confidence_summaries``.

    The error is at most one building plus the share of the zone that one quantile point represents.
    """
    queries = (
        with_cache_key(requests.filter(col("query_type") == "q1"))
        .select(col("zone_a").alias("zone_id"), "confidence_min")
        .distinct()
    )
    num_matching_points = array_size(
        F.filter("points", lambda point: point >= col("confidence_min"))
    )
    estimate = rint(col("n_scored") * num_matching_points / array_size("points")).cast(
        "long"
    )
    return lookup(queries, summaries, ["zone_id"]).select(
        *queries.columns, "n_scored", null_to_zero(estimate).alias("est_n")
    )
