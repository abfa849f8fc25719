"""Traffic metrics from recorded requests. Redelivered requests are counted only once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    timestamp_micros,
    try_multiply,
    unix_micros,
    when,
)

from zonemeter import defaults
from zonemeter.functions.keys import QUERY_TYPES
from zonemeter.functions.numeric import null_to_zero, safe_divide
from zonemeter.functions.times import MINUTE, elapsed, seconds_to_micros, period_start
from zonemeter.operators.requests import filter_valid_requests, with_cache_key
from zonemeter.operators.zones import zone_census
from zonemeter.plans.joins import lookup
from zonemeter.plans.lifetimes import with_covering_write
from zonemeter.plans.lineage import materialize
from zonemeter.plans.quantiles import exact_quantiles
from zonemeter.plans.running import running_sum, with_global_running_aggregates
from zonemeter.plans.timeline import merge_spans

CANDIDATE_TTLS = (15, 30, 60, 300, 3600)
DELAY_QUANTILES = {"p50_delay_s": 0.5, "p99_delay_s": 0.99, "max_delay_s": 1.0}


def _to_key_events(requests: DataFrame, *extra_columns: str) -> DataFrame:
    return with_cache_key(requests).select(
        "cache_key",
        unix_micros("ts").alias("at"),
        col("request_id").alias("id"),
        *extra_columns
    )


def mark_duplicates_within_ttl(
    requests: DataFrame, ttl_seconds: float = defaults.TTL_SECONDS
) -> DataFrame:
    """Flag each request as ``kept`` unless a kept request with the same key came less than one TTL earlier."""
    return with_covering_write(
        _to_key_events(requests), ["cache_key"], [seconds_to_micros(ttl_seconds)]
    ).select(
        col("id").alias("request_id"),
        "cache_key",
        timestamp_micros("at").alias("ts"),
        (col("id") == col("write_id")).alias("kept"),
        col("write_id").alias("kept_request_id"),
    )


def ttl_sweep(
    requests: DataFrame, ttl_seconds: Sequence[int] = CANDIDATE_TTLS
) -> DataFrame:
    """Count the requests that would have been cache misses for each candidate TTL and query type."""
    events = _to_key_events(
        requests.filter(col("query_type").isin(*QUERY_TYPES)), "query_type"
    )
    n_requests = col("n_requests")
    n_computed = col("n_computed")
    return (
        with_covering_write(
            events,
            ["cache_key"],
            [seconds_to_micros(seconds) for seconds in ttl_seconds],
        )
        .groupBy(
            (col("lifetime") / seconds_to_micros(1)).cast("int").alias("ttl_s"),
            "query_type",
        )
        .agg(
            count("*").alias("n_requests"),
            count_if(col("id") == col("write_id")).alias("n_computed"),
        )
        .withColumn("repeat_rate", (n_requests - n_computed) / n_requests)
    )


def key_popularity(requests: DataFrame) -> DataFrame:
    """Rank cache keys by request count, with the cumulative share of requests at each rank."""
    key_stats = materialize(
        with_cache_key(requests)
        .select("request_id", "cache_key", "ts")
        .distinct()
        .groupBy("cache_key")
        .agg(
            count("*").alias("n_requests"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    total = key_stats.agg(null_to_zero(F.sum("n_requests"))).first()[0]
    ranked = with_global_running_aggregates(
        key_stats.withColumn("scarcity", -col("n_requests")),
        ["scarcity", "cache_key"],
        {"key_rank": running_sum(lit(1)), "covered": running_sum("n_requests")},
    )
    return ranked.select(
        *key_stats.columns,
        "key_rank",
        safe_divide(col("covered"), lit(total)).alias("cumulative_share")
    )


def zone_demand(
    requests: DataFrame, buildings: DataFrame, zones: DataFrame
) -> DataFrame:
    """Compute each zone's valid request counts, peak per minute, and rows scanned if requests ran individually."""
    first_zone = struct(col("zone_a").alias("zone_id"), col("minute"))
    second_zone = struct(
        col("zone_b").alias("zone_id"), lit(None).cast("timestamp").alias("minute")
    )
    first_zone_count = when(col("minute").isNotNull(), col("count"))
    demand = (
        filter_valid_requests(requests, zones)
        .select(
            "request_id",
            "query_type",
            "zone_a",
            "zone_b",
            period_start(col("ts"), MINUTE).alias("minute"),
        )
        .distinct()
        .select(
            inline(
                when(
                    col("query_type") == "q4", array(first_zone, second_zone)
                ).otherwise(array(first_zone))
            )
        )
        .groupBy("zone_id", "minute")
        .count()
        .groupBy("zone_id")
        .agg(
            F.sum("count").alias("uses"),
            F.sum(first_zone_count).alias("as_first"),
            F.max(first_zone_count).alias("peak_per_minute"),
        )
    )
    return (
        zone_census(buildings, zones)
        .join(demand, "zone_id", "left")
        .fillna(0)
        .select(
            "zone_id",
            "as_first",
            (col("uses") - col("as_first")).alias("as_second"),
            "peak_per_minute",
            "n_buildings",
            try_multiply("uses", "n_buildings").alias("rows_scanned"),
        )
    )


def to_single_request_sessions(requests: DataFrame, zones: DataFrame) -> DataFrame:
    """Convert already deduplicated requests with a known ``zone_a`` into one session each, for ``merge_sessions``."""
    matched = lookup(
        requests.withColumnRenamed("zone_a", "zone_id"), zones, ["zone_id"], "left_semi"
    )
    ts = col("ts")
    return matched.select(
        "zone_id",
        ts.alias("started_at"),
        ts.alias("ended_at"),
        lit(1).alias("n_requests"),
    )


def merge_sessions(
    sessions: DataFrame, idle_seconds: float = defaults.TTL_SECONDS
) -> DataFrame:
    """Merge each zone's sessions that overlap or are less than ``idle_seconds`` apart."""
    spans = sessions.withColumns(
        {
            "start": unix_micros("started_at"),
            "end": unix_micros("ended_at"),
            "n": col("n_requests"),
        }
    )
    return merge_spans(spans, ["zone_id"], seconds_to_micros(idle_seconds) - 1).select(
        "zone_id",
        timestamp_micros("start").alias("started_at"),
        timestamp_micros("end").alias("ended_at"),
        col("n").alias("n_requests"),
    )


def compute_arrival_delays(requests: DataFrame, period: int = 60 * MINUTE) -> DataFrame:
    """Compute quantiles of request arrival delay, grouped by the period in which the requests were sent.

    The tail shows the watermark delay needed by a stream that uses client timestamps as event time.
    """
    delays = (
        requests.select("request_id", "ts", "arrived_at")
        .distinct()
        .select(
            period_start(col("ts"), period).alias("period_start"),
            elapsed(col("ts"), col("arrived_at")).alias("delay"),
        )
    )
    quantiles = exact_quantiles(
        materialize(delays), ["period_start"], "delay", DELAY_QUANTILES
    )
    return quantiles.withColumnRenamed("n", "n_requests")
