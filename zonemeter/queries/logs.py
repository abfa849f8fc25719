"""Queries about event logs, experiments and metric messages."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from zonemeter.jobs import reconciling, reporting, training
from zonemeter.models import latency_regimes, traffic_skew
from zonemeter.operators import (
    cache_behaviour,
    capacity,
    drift,
    events,
    experiments,
    latency,
    metrics,
    reports,
    sketches,
)
from zonemeter.sources.table_folder import TableFolder
from zonemeter.sources.tables import read_table, read_tables

# Models are trained on the logs before this timestamp and evaluated on the rest.
HOLDOUT_START = datetime(2025, 3, 8, tzinfo=UTC)


def _read_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_log")


def _load_experiment_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.experiment_rates(_read_event_log(spark, data_dir))


def flatten_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the outcome, key and latency from each metric message, or its rejection reason."""
    flattened = metrics.flatten_messages(read_table(spark, data_dir, "metric_messages"))
    return flattened.select("message_id", "status", "evento", "cache_key", "t_res")


def clean_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all log lines with typed timestamps, outcomes and latencies."""
    return events.clean_events(_read_event_log(spark, data_dir))


def event_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each event's elapsed time since the start of its log and since the previous event."""
    return events.event_timing(_read_event_log(spark, data_dir))


def error_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find backend outages and the cache hits served during them."""
    return events.error_bursts(_read_event_log(spark, data_dir))


def experiment_sweep_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the experiment plan with the available logs."""
    return experiments.check_plan(
        *read_tables(spark, data_dir, "experiment_plan", "event_log")
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size, duration, throughput and success rate of each run."""
    return experiments.run_summary(_read_event_log(spark, data_dir))


def experiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each experiment's hit rate and its mean and 95th-percentile latencies."""
    return experiments.experiment_summary(_read_event_log(spark, data_dir))


def format_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the experiment summary as text for printing."""
    return reports.format_summary(experiment_summary(spark, data_dir))


def slice_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the LRU experiments under Zipf traffic, in ascending order of memory size."""
    selected = reports.select_experiments(
        _load_experiment_rates(spark, data_dir), distribution="zipf", policy="lru"
    )
    return reports.order_by_memory(selected)


def hit_rate_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot hit rates by eviction policy for each distribution and memory size."""
    return reports.hit_rate_pivot(_load_experiment_rates(spark, data_dir))


def latency_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean latencies for all twenty planned combinations of factors."""
    return reports.latency_matrix(_load_experiment_rates(spark, data_dir))


def compare_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hit rate gain of Zipf over uniform traffic, in percentage points."""
    return reports.compare_distributions(_load_experiment_rates(spark, data_dir))


def compare_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hit rate gain of LFU over LRU, in percentage points."""
    return reports.compare_policies(_load_experiment_rates(spark, data_dir))


def policy_effect_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the gain of LFU over LRU in each configuration, alongside the run-to-run variation."""
    return reports.estimate_policy_effect(_load_experiment_rates(spark, data_dir))


def rank_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five and bottom five experiments by hit rate."""
    return reports.rank_experiments(_load_experiment_rates(spark, data_dir))


def factor_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hit rates and tail latency over every subset of the factors."""
    return experiments.factor_cube(_read_event_log(spark, data_dir))


def experiment_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the statistics for each experiment's outcome chart and latency box plot."""
    return reporting.latency_report(
        _read_event_log(spark, data_dir), TableFolder.scratch(spark, "latency-report")
    )


def latency_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the low and high latency outliers in each experiment."""
    return latency.latency_outliers(_read_event_log(spark, data_dir))


def peak_live_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cache capacity, in entries, that each experiment would need to avoid evictions."""
    return cache_behaviour.peak_live_keys(_read_event_log(spark, data_dir))


def cache_memory_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the peak memory of each experiment's unexpired results relative to its memory limit."""
    return cache_behaviour.estimate_peak_memory(
        *read_tables(spark, data_dir, "event_log", "stored_results")
    )


def cache_capacity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each experiment's key reuse fits in a cache of 1, 2, 4 or more entries."""
    return capacity.capacity_curve(_read_event_log(spark, data_dir))


def rerun_latency_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each run's latency drift relative to the other runs of the same case."""
    return drift.latency_drift(_read_event_log(spark, data_dir))


def reconcile_log_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each downloaded log copy appends to or rewrites the version it replaces."""
    lines, downloads = read_tables(spark, data_dir, "event_log", "log_downloads")
    return reconciling.reconcile(
        lines, downloads, TableFolder.scratch(spark, "reconciliation")
    )


def early_miss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each experiment's misses by cause and check that its hits respect the TTL."""
    return cache_behaviour.classify_misses(_read_event_log(spark, data_dir))


def hit_rate_by_query_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit rate and miss cost by query type and zone."""
    return cache_behaviour.hit_rate_by_query_and_zone(
        *read_tables(spark, data_dir, "event_log", "zones")
    )


def cache_warmup_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each experiment's hit rate in ten-second intervals from its start."""
    return cache_behaviour.warmup_curve(_read_event_log(spark, data_dir))


def rolling_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute load and hit rate over a trailing one-minute window at each event."""
    return cache_behaviour.rolling_hit_rate(_read_event_log(spark, data_dir))


def cache_time_saved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the client wait time saved by cache hits in each experiment."""
    return cache_behaviour.time_saved(_read_event_log(spark, data_dir))


def key_reuse_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the time between requests for the same key, showing the potential gain from a longer TTL."""
    return cache_behaviour.reuse_gaps(_read_event_log(spark, data_dir))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latencies in a single pass over the logs."""
    return sketches.estimate_latency_percentiles(_read_event_log(spark, data_dir))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct key counts by merging stored per-experiment sketches."""
    key_sketches = sketches.key_sketches(_read_event_log(spark, data_dir))
    return sketches.estimate_distinct_keys(
        TableFolder.scratch(spark, "sketches").publish("key_sketches", key_sketches)
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys that each account for at least 0.1% of all misses, as candidates for cache warming."""
    return sketches.find_hot_keys(_read_event_log(spark, data_dir))


def traffic_skew_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Zipf exponent to measure each experiment's observed traffic skew."""
    return traffic_skew.fit_zipf(_read_event_log(spark, data_dir))


def hit_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the earlier logs and predict the hit probability of each held-out event."""
    output = TableFolder.scratch(spark, "hit-model")
    return training.train_hit_probability(
        _read_event_log(spark, data_dir), HOLDOUT_START, output
    )


def miss_latency_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the earlier logs and predict the latency of each held-out miss."""
    tables = read_tables(spark, data_dir, "event_log", "buildings", "zones")
    predictions = training.train_miss_latency(
        *tables, HOLDOUT_START, TableFolder.scratch(spark, "latency-model")
    )
    return predictions.select("line_id", "n_buildings", "latency", "predicted")


def latency_regime_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each run at its latency change points and flag the slow segments."""
    return latency_regimes.latency_regimes(_read_event_log(spark, data_dir))
