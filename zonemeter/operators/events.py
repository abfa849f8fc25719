"""Parse raw log lines into typed events and compute metrics that apply to any log, experiment or not.

Input lines have ``file_name`` and the string columns ``ts_text``, ``evento``, ``cache_key`` and ``t_res``.
Operators that order lines also require a unique ``line_id``. Duplicate lines are always counted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
)

from zonemeter.functions.experiments import experiment_name, is_experiment
from zonemeter.functions.numeric import null_to_zero
from zonemeter.functions.outcomes import (
    ERROR,
    HIT,
    MISS,
    collector_counters,
    replace_zero_latency,
    has_outcome,
    outcome,
)
from zonemeter.functions.text import finite_number
from zonemeter.functions.times import (
    MILLISECOND,
    SECOND,
    iso_text,
    seconds_to_micros,
    parse_time,
)
from zonemeter.plans.joins import lookup
from zonemeter.plans.lineage import with_columns_evaluated_once, materialize
from zonemeter.plans.running import running_max, running_min, with_running_aggregates
from zonemeter.plans.timeline import merge_spans, events_to_spans, time_slot

# Sort key for a log's events: timestamp, with ties broken by load order.
EVENT_ORDER = ("at", "line_id")


def _parse_latency() -> Column:
    return finite_number(col("t_res"))


def with_outcome_and_latency(lines: DataFrame) -> DataFrame:
    """Add ``outcome`` and ``latency`` to every line. Either column is pruned if it is unused downstream."""
    return lines.withColumns(
        {"outcome": outcome(col("evento")), "latency": _parse_latency()}
    )


def filter_experiment_lines(lines: DataFrame) -> DataFrame:
    """Keep lines whose file name matches the experiment naming pattern, and add ``experiment``."""
    file_name = col("file_name")
    return lines.filter(is_experiment(file_name)).withColumn(
        "experiment", experiment_name(file_name)
    )


def filter_by_outcome(lines: DataFrame, *outcomes: str) -> DataFrame:
    """Keep lines with any of the given outcomes, and add ``outcome``."""
    return with_columns_evaluated_once(lines, outcome=outcome(col("evento"))).filter(
        has_outcome(*outcomes)
    )


def answered(lines: DataFrame) -> DataFrame:
    """Keep the cache hits and misses from experiment logs."""
    return filter_by_outcome(filter_experiment_lines(lines), HIT, MISS)


def filter_valid_time(lines: DataFrame) -> DataFrame:
    """Keep lines with a valid timestamp, and add it as ``at`` in epoch microseconds."""
    return with_columns_evaluated_once(
        lines, at=unix_micros(parse_time(col("ts_text")))
    ).filter(col("at").isNotNull())


def filter_valid_latency(lines: DataFrame) -> DataFrame:
    """Keep lines with a valid latency, and add it as ``latency`` in seconds."""
    return with_columns_evaluated_once(lines, latency=_parse_latency()).filter(
        col("latency").isNotNull()
    )


def filter_with_cache_key(lines: DataFrame) -> DataFrame:
    """Keep lines with a non-empty cache key, even if it is malformed."""
    return lines.filter(col("cache_key") != "")


def count_outcome_latencies(lines: DataFrame) -> DataFrame:
    """Count ``lines`` by log, ``outcome`` and ``latency``. This is the only input scan a latency report needs."""
    line_counts = lines.groupBy("file_name", "evento", "t_res").agg(
        count("*").alias("lines")
    )
    return materialize(with_outcome_and_latency(line_counts).drop("evento", "t_res"))


def filter_latency_samples(latency_counts: DataFrame) -> DataFrame:
    """Filter the output of ``count_outcome_latencies`` to experiment hits and misses with a non-null latency."""
    return filter_experiment_lines(latency_counts).filter(
        has_outcome(HIT, MISS) & col("latency").isNotNull()
    )


def clean_events(lines: DataFrame) -> DataFrame:
    """Parse the timestamp, outcome and latency of every line; unparseable values become null."""
    return with_outcome_and_latency(lines).select(
        "line_id",
        "file_name",
        parse_time(col("ts_text")).alias("ts"),
        "outcome",
        "cache_key",
        "latency",
        replace_zero_latency(col("latency")).alias("latency_floored"),
    )


def log_counters(lines: DataFrame, log_names: DataFrame | None = None) -> DataFrame:
    """Compute the collector's counters for each log, with zeros for logs in ``log_names`` that have no lines."""
    counters = lines.groupBy("file_name").agg(*collector_counters())
    return (
        counters
        if log_names is None
        else log_names.join(counters, "file_name", "left").fillna(0)
    )


def event_timing(lines: DataFrame) -> DataFrame:
    """Return each timestamped line's elapsed time since the start of its log and since the previous event."""
    event_time = col("at")
    events = with_running_aggregates(
        filter_valid_time(lines).select("file_name", *EVENT_ORDER),
        ["file_name"],
        EVENT_ORDER,
        {"start": running_min(event_time), "previous": running_max(event_time)},
        earlier_only=True,
        row_id="line_id",
    )
    return events.select(
        "line_id",
        timestamp_micros(event_time).alias("ts"),
        iso_text(timestamp_micros(event_time)).alias("iso_text"),
        (null_to_zero(event_time - col("start")) / SECOND).alias("elapsed_s"),
        ((event_time - col("previous")) / MILLISECOND).alias("gap_ms"),
    )


def error_bursts(
    lines: DataFrame, max_gap_seconds: float = 5, min_errors: int = 3
) -> DataFrame:
    """Sessionize errors at most ``max_gap_seconds`` apart into bursts, and count the hits served during each."""
    max_gap = seconds_to_micros(max_gap_seconds)
    event_time = col("at")
    start = col("start")
    end = col("end")
    error_spans = events_to_spans(
        filter_valid_time(filter_by_outcome(lines, ERROR)), ["file_name"], event_time
    )
    bursts = materialize(
        merge_spans(error_spans, ["file_name"], max_gap).filter(col("n") >= min_errors)
    )
    # Bursts in the same log never share a time slot, so each hit joins to at most one burst.
    burst_slots = bursts.withColumn(
        "slot", explode(sequence(time_slot(start, max_gap), end, lit(max_gap)))
    )
    hits = filter_valid_time(filter_by_outcome(lines, HIT)).select(
        "file_name", "at", time_slot(event_time, max_gap).alias("slot")
    )
    hits_by_burst = (
        lookup(hits, burst_slots, ["file_name", "slot"])
        .filter(event_time.between(start, end))
        .groupBy("file_name", "start")
    )
    return bursts.join(hits_by_burst.count(), ["file_name", "start"], "left").select(
        "file_name",
        timestamp_micros(start).alias("started_at"),
        timestamp_micros(end).alias("ended_at"),
        col("n").alias("n_errors"),
        null_to_zero("count").alias("hits_during"),
    )
