"""Per-log and per-experiment summaries: log inventory, plan completion and run statistics."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    size,
    split,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
)

from zonemeter.functions.experiments import (
    FACTORS,
    LOG_SUFFIX,
    build_experiment_name,
    experiment_name,
    parse_factors,
    name_problem,
)
from zonemeter.functions.numeric import null_to_zero, safe_divide
from zonemeter.functions.outcomes import (
    HIT,
    MISS,
    has_outcome,
    hit_and_miss_counts,
    hit_rate,
    mean_latencies,
)
from zonemeter.functions.times import elapsed, parse_time
from zonemeter.operators.events import (
    filter_valid_latency,
    filter_experiment_lines,
    filter_by_outcome,
    filter_latency_samples,
    count_outcome_latencies,
    with_outcome_and_latency,
)
from zonemeter.plans.lineage import materialize
from zonemeter.plans.quantiles import exact_quantiles

# Sentinel for "all levels" of a factor in subtotal rows. It cannot collide with a real level name.
ALL_LEVELS = "_all"

_TAIL_PERCENTILES = {"p95": 0.95}


def log_inventory(lines: DataFrame, log_names: DataFrame | None = None) -> DataFrame:
    """Return one row per log file with its experiment and factors, or the reason it is skipped.

    Pass ``log_names`` to include files that produced no lines.
    """
    return build_inventory_from_counts(
        with_outcome_and_latency(lines).withColumn("lines", lit(1)), log_names
    )


def _count_lines_with_outcome(*outcomes: str) -> Column:
    return null_to_zero(F.sum(when(has_outcome(*outcomes), col("lines"))))


def build_inventory_from_counts(
    line_counts: DataFrame, log_names: DataFrame | None = None
) -> DataFrame:
    files = line_counts.groupBy("file_name").agg(
        F.sum("lines").alias("n_rows"),
        _count_lines_with_outcome(HIT, MISS).alias("n_answered"),
    )
    if log_names is not None:
        files = log_names.join(files, "file_name", "left").fillna(0)
    skip_reason = coalesce(
        name_problem(col("file_name")), when(col("n_answered") == 0, "no_data")
    )
    return (
        files.withColumn(
            "experiment", when(skip_reason.isNull(), experiment_name(col("file_name")))
        )
        .withColumns(parse_factors(col("experiment")))
        .select(
            "file_name",
            coalesce(skip_reason, lit("ok")).alias("status"),
            "experiment",
            *FACTORS,
            "n_rows",
        )
    )


def get_latest_downloads(downloads: DataFrame) -> DataFrame:
    """Return the latest ``downloaded_at`` for each downloaded log."""
    return downloads.groupBy("file_name").agg(
        F.max("downloaded_at").alias("downloaded_at")
    )


def _name_prefixes(file_name: Column) -> Column:
    """Return every prefix of the file name that is followed by an underscore."""
    parts = split(file_name, "_")
    leading_parts = F.slice(parts, 1, size(parts) - 1)
    return transform(
        leading_parts, lambda _, index: array_join(F.slice(parts, 1, index + 1), "_")
    )


def check_plan(plan: DataFrame, lines: DataFrame) -> DataFrame:
    """Report whether each planned experiment has a log, the fraction of planned requests logged, and its rerun count."""
    file_name = col("file_name")
    is_exact_match = col("experiment") == experiment_name(file_name)
    log_stats = (
        lines.filter(file_name.endswith(LOG_SUFFIX))
        .groupBy("file_name")
        .count()
        .withColumn(
            "experiment",
            explode(
                array_append(_name_prefixes(file_name), experiment_name(file_name))
            ),
        )
        .groupBy("experiment")
        .agg(
            F.sum(when(is_exact_match, col("count"))).alias("n_rows"),
            count_if(~is_exact_match).alias("n_reruns"),
        )
    )
    planned = plan.withColumn(
        "experiment",
        build_experiment_name(
            *map(col, ("traffic", "eviction_policy", "memory_limit"))
        ),
    )
    n_rows = null_to_zero("n_rows")
    return planned.join(log_stats, "experiment", "left").select(
        "plan_id",
        "experiment",
        (n_rows > 0).alias("present"),
        n_rows.alias("n_rows"),
        try_divide(n_rows, "planned_requests").alias("completion"),
        null_to_zero("n_reruns").alias("n_reruns"),
    )


def run_summary(lines: DataFrame) -> DataFrame:
    """Compute requests, successes (hits and misses), failures, duration and throughput per experiment."""
    n_requests = count("*")
    successes = count_if(has_outcome(HIT, MISS))
    duration = elapsed(F.min("ts"), F.max("ts"))
    return (
        with_outcome_and_latency(filter_experiment_lines(lines))
        .withColumn("ts", parse_time(col("ts_text")))
        .groupBy("experiment")
        .agg(
            n_requests.alias("n_requests"),
            successes.alias("successes"),
            (n_requests - successes).alias("failures"),
            duration.alias("elapsed_s"),
            try_divide(successes, duration).alias("throughput"),
            (100 * successes / n_requests).alias("success_pct"),
        )
    )


def outcome_totals(lines: DataFrame, also_by: Sequence[str] = ()) -> DataFrame:
    """Compute hits, misses, hit rate and mean latencies per experiment, including those with no hits or misses.

    Uses a single aggregation, so ``lines`` may be a streaming DataFrame.
    """
    by_file = with_outcome_and_latency(lines).groupBy("file_name", *also_by)
    return filter_experiment_lines(
        by_file.agg(*hit_and_miss_counts(), *mean_latencies())
    ).select(
        "experiment",
        *also_by,
        "hits",
        "misses",
        hit_rate().alias("hit_rate"),
        "avg_hit_time",
        "avg_miss_time",
    )


def experiment_rates(lines: DataFrame) -> DataFrame:
    """Return factors, counts, hit rate and mean latencies for each experiment with at least one hit or miss."""
    return (
        outcome_totals(lines)
        .withColumns(
            {"total": col("hits") + col("misses"), **parse_factors(col("experiment"))}
        )
        .filter(col("total") > 0)
        .select(
            "experiment",
            *FACTORS,
            "hits",
            "misses",
            "total",
            "hit_rate",
            "avg_hit_time",
            "avg_miss_time",
        )
    )


def experiment_summary(lines: DataFrame, parsed: bool = False) -> DataFrame:
    """Return the ``experiment_rates`` columns plus exact p95 latencies, which are 0 when there are no samples.

    Set ``parsed`` if the caller already stores the lines with ``outcome`` and ``latency``; this skips pre-aggregation.
    """
    return summarize_latency_counts(
        lines.select("file_name", "outcome", "latency", lit(1).alias("lines"))
        if parsed
        else count_outcome_latencies(lines)
    )


def summarize_latency_counts(latency_counts: DataFrame) -> DataFrame:
    def mean_latency(outcome: str) -> Column:
        weight = when(has_outcome(outcome) & col("latency").isNotNull(), col("lines"))
        return safe_divide(F.sum(weight * col("latency")), F.sum(weight))

    def p95_latency(outcome: str) -> Column:
        return null_to_zero(F.max(when(has_outcome(outcome), col("p95"))))

    percentiles = exact_quantiles(
        filter_latency_samples(latency_counts),
        ["experiment", "outcome"],
        "latency",
        _TAIL_PERCENTILES,
        "lines",
    )
    metrics = {
        "hits": _count_lines_with_outcome(HIT),
        "misses": _count_lines_with_outcome(MISS),
        "total": _count_lines_with_outcome(HIT, MISS),
        "hit_rate": safe_divide(
            _count_lines_with_outcome(HIT), _count_lines_with_outcome(HIT, MISS)
        ),
        "avg_hit_time": mean_latency(HIT),
        "avg_miss_time": mean_latency(MISS),
        "p95_hit": p95_latency(HIT),
        "p95_miss": p95_latency(MISS),
    }
    return (
        filter_experiment_lines(latency_counts)
        .unionByName(percentiles, allowMissingColumns=True)
        .groupBy("experiment")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .filter(col("total") > 0)
        .withColumns(parse_factors(col("experiment")))
        .select("experiment", *FACTORS, *metrics)
    )


def _expand_cube_levels(df: DataFrame, *columns: str) -> DataFrame:
    """Expand each row into the cube's eight grouping sets, with ``ALL_LEVELS`` for the rolled-up factors."""
    level_options = [(col(factor), lit(ALL_LEVELS).alias(factor)) for factor in FACTORS]
    return df.select(
        inline(
            array(*(struct(*grouping_set) for grouping_set in product(*level_options)))
        ),
        *columns,
    )


def factor_cube(lines: DataFrame) -> DataFrame:
    """Compute hit rates and exact p95 miss latency for every grouping set of the three factors."""
    rates = (
        _expand_cube_levels(experiment_rates(lines), "hits", "misses", "hit_rate")
        .groupBy(*FACTORS)
        .agg(
            count("*").alias("n_experiments"),
            F.sum("hits").alias("hits"),
            F.sum("misses").alias("misses"),
            avg("hit_rate").alias("mean_hit_rate"),
        )
    )
    misses = filter_valid_latency(
        filter_by_outcome(filter_experiment_lines(lines), MISS)
    )
    latency_counts = materialize(
        misses.groupBy(
            substring_index("experiment", "_", len(FACTORS)).alias("case"), "latency"
        )
        .count()
        .withColumns(parse_factors(col("case")))
        .drop("case")
    )
    percentiles = exact_quantiles(
        _expand_cube_levels(latency_counts, "latency", "count"),
        FACTORS,
        "latency",
        _TAIL_PERCENTILES,
        "count",
    )
    return rates.join(percentiles, list(FACTORS), "left").select(
        *FACTORS,
        "n_experiments",
        "hits",
        "misses",
        hit_rate().alias("pooled_hit_rate"),
        "mean_hit_rate",
        null_to_zero("p95").alias("p95_miss"),
    )
