"""Reports that compare experiments, built from a summary with one row per experiment."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    min_by,
    posexplode,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)

from zonemeter import defaults
from zonemeter.functions.experiments import (
    FACTORS,
    level_rank,
    to_log_file_name,
    memory_label,
)
from zonemeter.functions.numeric import null_to_zero
from zonemeter.functions.text import format_fixed_point
from zonemeter.plans.lineage import materialize
from zonemeter.plans.running import running_sum, with_global_running_aggregates
from zonemeter.sources.tables import literal_table

_GRID_METRICS = ("hit_rate", "avg_hit_time", "avg_miss_time")


@dataclass(frozen=True)
class ExperimentDesign:
    """The levels of each factor that a parameter sweep should cover, in display order."""

    distributions: Sequence[str] = defaults.DISTRIBUTIONS
    policies: Sequence[str] = defaults.POLICIES
    memory_sizes: Sequence[str] = defaults.MEMORY_SIZES


STANDARD_DESIGN = ExperimentDesign()


def _hit_rate_pct() -> Column:
    return col("hit_rate") * 100


def _to_milliseconds(seconds_col: str) -> Column:
    return col(seconds_col) * 1000


def fill_design_grid(
    summary: DataFrame, design: ExperimentDesign = STANDARD_DESIGN
) -> DataFrame:
    """Return each factor combination in the design with its first experiment by file name, or zeros if it was never run."""
    combinations = literal_table(
        summary.sparkSession,
        product(design.distributions, design.policies, design.memory_sizes),
        ", ".join(f"{factor} string" for factor in FACTORS),
    )
    first_run = min_by(
        struct("experiment", *_GRID_METRICS), to_log_file_name(col("experiment"))
    )
    return combinations.join(
        summary.groupBy(*FACTORS).agg(first_run.alias("first")), list(FACTORS), "left"
    ).select(
        *FACTORS,
        "first.experiment",
        *(null_to_zero(f"first.{name}").alias(name) for name in _GRID_METRICS),
    )


def hit_rate_pivot(
    summary: DataFrame, design: ExperimentDesign = STANDARD_DESIGN
) -> DataFrame:
    """Pivot hit rate percentages into one row per distribution and memory size, with one column per policy."""
    return (
        fill_design_grid(summary, design)
        .groupBy(
            "distribution",
            "memory",
            level_rank(col("memory"), design.memory_sizes).alias("memory_rank"),
        )
        .agg(
            *(
                F.max(when(col("policy") == policy, _hit_rate_pct())).alias(
                    f"{policy}_pct"
                )
                for policy in design.policies
            )
        )
    )


def latency_matrix(
    summary: DataFrame, design: ExperimentDesign = STANDARD_DESIGN
) -> DataFrame:
    """Return the mean hit and miss latency in milliseconds for each factor combination in the design."""
    means = [
        _to_milliseconds(f"avg_{outcome}_time").alias(f"{outcome}_ms")
        for outcome in ("hit", "miss")
    ]
    return fill_design_grid(summary, design).select(*FACTORS, "experiment", *means)


def select_experiments(summary: DataFrame, **levels: str) -> DataFrame:
    """Filter experiments by factor level, for example ``policy="lru"``."""
    for factor, level in levels.items():
        summary = summary.filter(col(factor) == level)
    return summary


def order_by_memory(
    summary: DataFrame, memory_sizes: Sequence[str] = defaults.MEMORY_SIZES
) -> DataFrame:
    """Assign row numbers in ``memory_sizes`` order, so that 25mb precedes 200mb; unlisted sizes come last."""
    rank = level_rank(col("memory"), memory_sizes)
    ranked = summary.select(
        "experiment",
        "memory",
        rank.alias("memory_rank"),
        when(rank.isNotNull(), memory_label(col("memory"))).alias("memory_label"),
        "hit_rate",
        coalesce(rank, lit(len(memory_sizes) + 1)).alias("place"),
    )
    numbered = with_global_running_aggregates(
        materialize(ranked), ["place", "experiment"], {"row_no": running_sum(lit(1))}
    )
    return numbered.drop("place")


def compare_levels(
    summary: DataFrame, factor: str, levels: tuple[str, str], baseline: str
) -> DataFrame:
    """Return one row with the unweighted mean hit rate at two factor levels and the difference from the baseline."""
    (other,) = set(levels) - {baseline}
    hit_pcts = {level: when(col(factor) == level, _hit_rate_pct()) for level in levels}
    return summary.agg(
        *(count(hit_pct).alias(f"n_{level}") for level, hit_pct in hit_pcts.items()),
        *(avg(hit_pct).alias(f"{level}_pct") for level, hit_pct in hit_pcts.items()),
        (avg(hit_pcts[other]) - avg(hit_pcts[baseline])).alias("diff_points"),
    )


def compare_distributions(summary: DataFrame) -> DataFrame:
    return compare_levels(
        summary, "distribution", defaults.DISTRIBUTIONS, baseline="uniform"
    )


def compare_policies(summary: DataFrame) -> DataFrame:
    return compare_levels(summary, "policy", defaults.POLICIES, baseline="lru")


def estimate_policy_effect(
    summary: DataFrame, baseline: str = "lru", other: str = "lfu"
) -> DataFrame:
    """Estimate the hit rate difference between two policies and its standard error over reruns, per distribution and memory size."""
    hit_pcts = {
        policy: when(col("policy") == policy, _hit_rate_pct())
        for policy in (baseline, other)
    }
    variance_of_mean = {
        policy: try_divide(var_samp(hit_pct), count(hit_pct))
        for policy, hit_pct in hit_pcts.items()
    }
    return (
        summary.groupBy("distribution", "memory")
        .agg(
            *(
                count(hit_pct).alias(f"n_{policy}")
                for policy, hit_pct in hit_pcts.items()
            ),
            (avg(hit_pcts[other]) - avg(hit_pcts[baseline])).alias("diff_points"),
            sqrt(variance_of_mean[baseline] + variance_of_mean[other]).alias(
                "std_error"
            ),
        )
        .filter(col("diff_points").isNotNull())
    )


def rank_experiments(summary: DataFrame, places: int = 5) -> DataFrame:
    """Return the ``best`` and ``worst`` experiments by hit rate. Both rankings break ties by ascending file name."""
    output_fields = struct("experiment", "hit_rate", "avg_hit_time").alias("shown")

    def get_top_n(ranking: str, sort_key: Column) -> DataFrame:
        entry = struct(sort_key, to_log_file_name(col("experiment")), output_fields)
        return (
            summary.select(entry.alias("entry"))
            .orderBy("entry")
            .limit(places)
            .select(
                posexplode(sort_array(collect_list("entry"))).alias("index", "entry")
            )
            .select(
                lit(ranking).alias("ranking"),
                (col("index") + 1).alias("place"),
                "entry.shown.*",
            )
        )

    return get_top_n("best", -col("hit_rate")).union(
        get_top_n("worst", col("hit_rate"))
    )


def format_summary(summary: DataFrame) -> DataFrame:
    """Format the summary for the printed report, with rates like ``12.3%`` and latencies like ``1.20 ms``."""
    latency_columns = {
        "avg_hit_text": "avg_hit_time",
        "avg_miss_text": "avg_miss_time",
        "p95_hit_text": "p95_hit",
    }
    return summary.select(
        "experiment",
        col("total").cast("string").alias("total_text"),
        format_fixed_point(_hit_rate_pct(), 1, "%").alias("hit_rate_text"),
        *(
            format_fixed_point(_to_milliseconds(seconds_col), 2, " ms").alias(name)
            for name, seconds_col in latency_columns.items()
        ),
    )
