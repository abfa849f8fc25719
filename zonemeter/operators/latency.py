"""Box plot statistics for the distribution of hit and miss latencies in each experiment."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from zonemeter.functions.outcomes import replace_zero_latency
from zonemeter.operators.events import (
    answered,
    filter_valid_latency,
    filter_latency_samples,
    count_outcome_latencies,
)
from zonemeter.plans.joins import BROADCAST_THRESHOLD_BYTES, lookup, estimate_row_bytes
from zonemeter.plans.lineage import materialize_with_metrics
from zonemeter.plans.quantiles import exact_quantiles

GROUP_KEYS = ("experiment", "outcome")
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Tukey fences lie this many interquartile ranges below p25 and above p75. A sample on a fence, within
# floating-point tolerance, is not an outlier.
IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9


def extract_latency_samples(lines: DataFrame) -> DataFrame:
    """Return experiment hits and misses with a valid latency, replacing a latency of exactly 0 with one microsecond."""
    return filter_valid_latency(answered(lines)).withColumn(
        "latency", replace_zero_latency(col("latency"))
    )


def _get_floored_samples(latency_counts: DataFrame) -> DataFrame:
    return filter_latency_samples(latency_counts).withColumn(
        "latency", replace_zero_latency(col("latency"))
    )


def _share_pct() -> Column:
    return (100 * col("n") / F.sum("n").over(Window.partitionBy("experiment"))).alias(
        "share_pct"
    )


def outcome_shares(lines: DataFrame) -> DataFrame:
    """Compute the count and percentage of hits and misses among each experiment's latency samples."""
    return (
        extract_latency_samples(lines)
        .groupBy(*GROUP_KEYS)
        .agg(count("*").alias("n"))
        .select("*", _share_pct())
    )


def _flag_outliers(samples: DataFrame, latency_counts: DataFrame) -> DataFrame:
    """Join samples to their group's quartiles and set ``side`` for those outside the Tukey fences."""
    quartiles = exact_quantiles(
        latency_counts, GROUP_KEYS, "latency", QUARTILES, "lines"
    )
    quartiles, metrics = materialize_with_metrics(
        quartiles, size=F.sum(estimate_row_bytes(quartiles))
    )
    join_strategy = (
        "broadcast" if (metrics["size"] or 0) <= BROADCAST_THRESHOLD_BYTES else "merge"
    )
    latency = col("latency")
    p25 = col("p25")
    p75 = col("p75")
    margin = IQR_MULTIPLIER * (p75 - p25) + FENCE_TOLERANCE
    outlier_side = when(latency < p25 - margin, "low").when(
        latency > p75 + margin, "high"
    )
    return lookup(samples, quartiles.hint(join_strategy), GROUP_KEYS).withColumn(
        "side", outlier_side
    )


def compute_box_plot_stats(lines: DataFrame) -> DataFrame:
    """Compute sample share, quartiles, whiskers and outlier count per experiment and outcome.

    A whisker ends at the farthest sample within the fences, but never inside the box.
    """
    return box_plot_stats_from_counts(count_outcome_latencies(lines))


def box_plot_stats_from_counts(latency_counts: DataFrame) -> DataFrame:
    samples = _get_floored_samples(latency_counts)
    inlier_latency = when(col("side").isNull(), col("latency"))
    return (
        _flag_outliers(samples, samples)
        .groupBy(*GROUP_KEYS, "n", *QUARTILES)
        .agg(
            least(F.min(inlier_latency), "p25").alias("whisker_low"),
            greatest(F.max(inlier_latency), "p75").alias("whisker_high"),
            F.sum(col("lines") * col("side").isNotNull().cast("int")).alias(
                "n_outliers"
            ),
        )
        .select(
            *GROUP_KEYS,
            "n",
            _share_pct(),
            *QUARTILES,
            "whisker_low",
            "whisker_high",
            "n_outliers"
        )
    )


def latency_outliers(lines: DataFrame) -> DataFrame:
    """Return the lines whose latency is outside the ``low`` or ``high`` fence for their experiment and outcome."""
    flagged = _flag_outliers(
        extract_latency_samples(lines),
        _get_floored_samples(count_outcome_latencies(lines)),
    )
    return flagged.filter(col("side").isNotNull()).select(
        "line_id", *GROUP_KEYS, "latency", "side"
    )
