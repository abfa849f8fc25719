"""Latency drift between each run and the other runs of its case, as one-sided Kolmogorov-Smirnov statistics.

Runs are never compared pairwise. The peers' cumulative count at a latency is the case's count minus the run's, and
the gap between the empirical CDFs peaks at or just below one of the run's own latencies. Two running counts and one
join are therefore enough to compute every statistic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, substring_index, try_divide

from zonemeter.functions.experiments import FACTORS
from zonemeter.operators.events import answered, filter_valid_latency
from zonemeter.plans.hot_groups import BAND_ROWS
from zonemeter.plans.joins import lookup
from zonemeter.plans.lineage import materialize
from zonemeter.plans.running import running_sum, with_running_aggregates

_RUN = ["experiment", "outcome"]
_CASE = ["case", "outcome"]


def _gap(case_cumulative: Column, run_cumulative: Column) -> Column:
    return try_divide(
        case_cumulative - run_cumulative, "n_others"
    ) - run_cumulative / col("n")


def latency_drift(lines: DataFrame, band_rows: int = BAND_ROWS) -> DataFrame:
    """Return sample size ``n``, peer sample size ``n_others`` and two KS statistics per experiment and outcome with latencies.

    Peers are the other experiments with exactly the same three factors, pooled. The gap at a given latency is the
    peers' empirical CDF minus the run's. ``slower_by`` is the maximum gap and ``faster_by`` is the maximum negated
    gap. Both are exact, range from 0 to 1, and are null if there are no peers.
    """
    latency_counts = (
        filter_valid_latency(answered(lines))
        .groupBy(*_RUN, "latency")
        .agg(count("*").alias("own_at"))
    )
    run_counts = materialize(
        latency_counts.withColumn(
            "case", substring_index("experiment", "_", len(FACTORS))
        )
    )
    case_counts = materialize(
        run_counts.groupBy(*_CASE, "latency").agg(F.sum("own_at").alias("case_at"))
    )
    sample_sizes = lookup(
        run_counts.groupBy(*_RUN, "case").agg(F.sum("own_at").alias("n")),
        case_counts.groupBy(_CASE).agg(F.sum("case_at").alias("n_case")),
        _CASE,
    ).select(*_RUN, "n", (col("n_case") - col("n")).alias("n_others"))
    cumulative_counts = lookup(
        with_running_aggregates(
            run_counts,
            _RUN,
            ["latency"],
            {"own_up_to": running_sum("own_at")},
            band_rows=band_rows,
        ),
        with_running_aggregates(
            case_counts,
            _CASE,
            ["latency"],
            {"case_up_to": running_sum("case_at")},
            band_rows=band_rows,
        ),
        [*_CASE, "latency"],
    )
    run_cumulative = col("own_up_to")
    case_cumulative = col("case_up_to")
    gap_below = _gap(case_cumulative - col("case_at"), run_cumulative - col("own_at"))
    gap_at = _gap(case_cumulative, run_cumulative)
    by_run = lookup(cumulative_counts, sample_sizes, _RUN).groupBy(
        *_RUN, "n", "n_others"
    )
    return by_run.agg(
        F.max(gap_below).alias("slower_by"), F.max(0 - gap_at).alias("faster_by")
    )
