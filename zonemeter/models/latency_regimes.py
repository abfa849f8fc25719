"""Segment each run into regimes of stable latency to detect periods distorted by a slow host.

A slow host scales hit and miss latencies by the same factor, which shifts both on a log scale. Spark aggregates
log latencies into short time steps. Starting from one segment per step, adjacent segments of a run are merged
until every remaining difference is both significant and large. Each segment is compared with a baseline
computed across all experiments, so runs that are slow throughout are also detected.
"""

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exp,
    greatest,
    inline,
    least,
    lit,
    log,
    sqrt,
    struct,
    timestamp_micros,
    try_divide,
    var_pop,
    when,
)

from zonemeter.functions.numeric import floor_to_multiple, null_to_zero, safe_divide
from zonemeter.functions.outcomes import HIT, MISS, has_outcome
from zonemeter.functions.times import seconds_to_micros
from zonemeter.operators.events import answered, filter_valid_latency, filter_valid_time
from zonemeter.plans.lineage import materialize_with_metrics
from zonemeter.plans.quantiles import exact_quantiles

_OUTCOMES = {"hit": HIT, "miss": MISS}
# A change point must explain this multiple of the noise variance, scaled by the log of the event count.
_PENALTY = 3.0
# Cap each event's evidence for a change at this many standard deviations, so outliers alone are not significant.
_MAX_DEVIATIONS = 2.0
# Hosts can run slower than normal but never faster, so the baseline is a low quantile of the per-run means.
_BASELINE_QUANTILE = 0.25
# Runs are weighted by event count up to this cap, so tiny runs carry little weight and no long run dominates.
_FULL_WEIGHT = 1000
# A slowdown is statistically significant if it exceeds the baseline by this many standard errors.
_STANDARD_ERRORS = 3.0

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _excess_log_latency(counts: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Return each step's total log latency in excess of the run's event-weighted median of step means."""
    means = sums / np.maximum(counts, 1)
    median = (
        np.quantile(means, 0.5, weights=counts, method="inverted_cdf")
        if counts.any()
        else 0.0
    )
    return sums - median * counts


def _detect_change_points(
    counts: np.ndarray,
    sums: np.ndarray,
    sum_squares: np.ndarray,
    noise_variance: float,
    min_shift: float,
) -> np.ndarray:
    """Return each regime's first step index. Each pass drops the weak boundaries whose gain is a local minimum.

    Boundaries are tested against the variance of both adjacent segments, which an outlier inflates as much as the mean.
    """
    starts = np.arange(len(counts))
    penalty = _PENALTY * math.log1p(counts.sum())
    while True:
        sizes = np.add.reduceat(counts, starts)
        means = np.add.reduceat(sums, starts) / sizes
        var_of_means = (
            np.maximum(
                np.add.reduceat(sum_squares, starts) / sizes - means**2, noise_variance
            )
            / sizes
        )
        shifts = np.abs(np.diff(means))
        gains = np.minimum(shifts**2, _MAX_DEVIATIONS**2 * noise_variance) / (
            var_of_means[:-1] + var_of_means[1:]
        )
        is_weak = (gains <= penalty) | (shifts < min_shift)
        if not is_weak.any():
            return starts
        weak_gains = np.pad(np.where(is_weak, gains, np.inf), 1, constant_values=np.inf)
        is_dropped = is_weak & (gains <= np.minimum(weak_gains[:-2], weak_gains[2:]))
        starts = starts[np.append(True, ~is_dropped)]


def _label_steps(steps: pa.Table, min_ratio: float) -> pa.Table:
    steps = steps.sort_by("first")
    outcome_stats = [
        (steps[f"{name}_n"].to_numpy(), steps[f"{name}_sum"].to_numpy())
        for name in _OUTCOMES
    ]
    counts = sum(outcome_counts for outcome_counts, _ in outcome_stats)
    excesses = [_excess_log_latency(*stats) for stats in outcome_stats]
    scatter = steps["scatter"].to_numpy()
    sum_squares = scatter + sum(
        excess**2 / np.maximum(n, 1)
        for excess, (n, _) in zip(excesses, outcome_stats, strict=True)
    )
    dof = counts.sum() - sum(
        np.count_nonzero(outcome_counts) for outcome_counts, _ in outcome_stats
    )
    noise_variance = max(
        scatter.sum() / dof if dof else sum_squares.sum() / counts.sum(), 1e-12
    )
    starts = _detect_change_points(
        counts, sum(excesses), sum_squares, noise_variance, math.log(min_ratio)
    )
    return steps.append_column(
        "regime",
        pa.array(np.searchsorted(starts, np.arange(len(steps)), "right"), pa.int32()),
    )


def _compute_baseline_levels(steps: DataFrame) -> dict[str, float]:
    """Return the baseline mean log latency across experiments for each observed outcome."""
    runs = steps.groupBy("experiment").agg(
        *(
            struct(
                lit(name).alias("outcome"),
                try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_n")).alias("level"),
                least(F.sum(f"{name}_n"), lit(_FULL_WEIGHT)).alias("weight"),
            ).alias(name)
            for name in _OUTCOMES
        )
    )
    levels = runs.select(inline(array(*_OUTCOMES)))
    baselines = exact_quantiles(
        levels, ["outcome"], "level", {"usual": _BASELINE_QUANTILE}, "weight"
    )
    return dict(baselines.select("outcome", "usual").collect())


def _aggregate_steps(lines: DataFrame, step_seconds: float) -> DataFrame:
    events = filter_valid_time(
        filter_valid_latency(answered(lines)).filter(col("latency") > 0)
    ).withColumn("log", log("latency"))
    log_latencies = {
        name: when(has_outcome(outcome), col("log"))
        for name, outcome in _OUTCOMES.items()
    }
    return events.groupBy(
        "experiment",
        floor_to_multiple(col("at"), seconds_to_micros(step_seconds)).alias("step"),
    ).agg(
        F.min("at").alias("first"),
        F.max("at").alias("last"),
        *(count(column).alias(f"{name}_n") for name, column in log_latencies.items()),
        *(
            null_to_zero(F.sum(column)).alias(f"{name}_sum")
            for name, column in log_latencies.items()
        ),
        sum(
            null_to_zero(var_pop(column) * count(column))
            for column in log_latencies.values()
        ).alias("scatter"),
    )


def latency_regimes(
    lines: DataFrame, step_seconds: float = 5, min_ratio: float = 1.5
) -> DataFrame:
    """Return one row per experiment and ``regime`` (numbered from 1), using hits and misses with positive latency.

    ``hit_time`` and ``miss_time`` are geometric means in seconds. ``slowdown`` is the ratio of the regime's latency
    to the baseline across all experiments. ``is_slow`` is true if it is at least ``min_ratio`` and statistically
    significant. Slow misses alongside normal hits are caused by large zones and do not count as a slowdown.
    The baseline weights each run by its event count, capped at 1,000 so that no long run dominates.
    """
    dof = F.sum(sum(greatest(col(f"{name}_n") - 1, lit(0)) for name in _OUTCOMES))
    steps, metrics = materialize_with_metrics(
        _aggregate_steps(lines, step_seconds), noise=safe_divide(F.sum("scatter"), dof)
    )
    baselines = _compute_baseline_levels(steps)
    labelled_steps = steps.groupBy("experiment").applyInArrow(
        lambda run: _label_steps(run, min_ratio), f"{steps.schema.toDDL()}, regime int"
    )
    n_events = F.sum(col("hit_n") + col("miss_n"))
    counts = [F.sum(f"{name}_n") for name in _OUTCOMES]
    excesses = [
        F.sum(f"{name}_sum") - baselines.get(name, 0.0) * n
        for name, n in zip(_OUTCOMES, counts, strict=True)
    ]
    # Each outcome's shift plus one standard error is an upper bound on the shift attributable to the host.
    upper_bounds = (
        try_divide(excess + sqrt(n * metrics["noise"]), n)
        for excess, n in zip(excesses, counts, strict=True)
    )
    shift = least(sum(excesses) / n_events, *upper_bounds)
    slowdown = exp(shift)
    is_significant = shift > _STANDARD_ERRORS * sqrt(metrics["noise"] / n_events)
    return labelled_steps.groupBy("experiment", "regime").agg(
        timestamp_micros(F.min("first")).alias("started_at"),
        timestamp_micros(F.max("last")).alias("ended_at"),
        n_events.alias("n_events"),
        *(
            exp(try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_n"))).alias(
                f"{name}_time"
            )
            for name in _OUTCOMES
        ),
        slowdown.alias("slowdown"),
        ((slowdown >= min_ratio) & is_significant).alias("is_slow"),
    )
