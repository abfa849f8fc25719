"""Cache behaviour metrics per experiment, derived from the sequence of logged hits and misses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    floor,
    greatest,
    inline,
    lit,
    max_by,
    octet_length,
    struct,
    timestamp_micros,
    try_divide,
    try_element_at,
    when,
)

from zonemeter import defaults
from zonemeter.functions.experiments import (
    parse_distribution,
    parse_factors,
    parse_memory_bytes,
)
from zonemeter.functions.keys import key_query_type
from zonemeter.functions.numeric import null_to_zero
from zonemeter.functions.outcomes import (
    HIT,
    MISS,
    has_outcome,
    hit_and_miss_counts,
    hit_rate,
    mean_latency,
)
from zonemeter.functions.times import seconds_to_micros
from zonemeter.operators.events import (
    EVENT_ORDER,
    answered,
    filter_with_cache_key,
    filter_valid_latency,
    filter_experiment_lines,
    filter_by_outcome,
    filter_valid_time,
    with_outcome_and_latency,
)
from zonemeter.operators.stored_results import entry_bytes, with_key_parts
from zonemeter.plans.joins import broadcast_if_small, lookup
from zonemeter.plans.lineage import materialize
from zonemeter.plans.running import running_max, running_sum, with_running_aggregates

# Lower bounds, in seconds, of the histogram buckets for gaps between accesses to a key.
GAP_CLASSES = (0, 1, 5, 15, 30, 60, 120, 300, 3600)

# Each experiment has its own cache, so an entry is identified by experiment and cache key.
ENTRY_KEY_COLUMNS = ("experiment", "cache_key")


def _with_previous_max(events: DataFrame, name: str, value: Column) -> DataFrame:
    """Add the maximum of ``value`` over earlier events for the same cache entry, or null if there is none."""
    return with_running_aggregates(
        events,
        ENTRY_KEY_COLUMNS,
        EVENT_ORDER,
        {name: running_max(value)},
        earlier_only=True,
        row_id="line_id",
    )


def _to_interval_deltas(df: DataFrame, start: Column, end: Column) -> DataFrame:
    """Explode each row into two deltas: a ``change`` of 1 at ``start`` and -1 at ``end``, with the time in ``moment``."""
    timestamps = {1: start, -1: end}
    deltas = [
        struct(timestamp.alias("moment"), lit(delta).alias("change"))
        for delta, timestamp in timestamps.items()
    ]
    return df.select("*", inline(array(*deltas)))


def classify_misses(
    lines: DataFrame, ttl_seconds: float = defaults.TTL_SECONDS
) -> DataFrame:
    """Classify and count each experiment's events by the time since the previous miss for the same key.

    A miss is ``cold`` if there is no previous miss, ``early`` if within the TTL (so the entry was evicted), and
    otherwise ``expired``. Hits are likewise ``orphan``, ``fresh`` or ``stale``; only fresh hits are expected.
    """
    events = filter_valid_time(answered(filter_with_cache_key(lines))).select(
        *ENTRY_KEY_COLUMNS, *EVENT_ORDER, "outcome"
    )
    age = col("at") - col("written_at")
    age_conditions = (
        age.isNull(),
        age < seconds_to_micros(ttl_seconds),
        age >= seconds_to_micros(ttl_seconds),
    )
    columns_by_outcome = {
        MISS: ("cold_misses", "early_misses", "expired_misses"),
        HIT: ("orphan_hits", "fresh_hits", "stale_hits"),
    }
    counts = [
        count_if(has_outcome(outcome) & age_condition).alias(name)
        for outcome, names in columns_by_outcome.items()
        for name, age_condition in zip(names, age_conditions, strict=True)
    ]
    events_with_write_time = _with_previous_max(
        events, "written_at", when(has_outcome(MISS), col("at"))
    )
    return events_with_write_time.groupBy("experiment").agg(*counts)


def time_saved(
    lines: DataFrame, ttl_seconds: float = defaults.TTL_SECONDS
) -> DataFrame:
    """Sum the seconds saved by each experiment's hits, relative to the misses that populated their entries."""
    events = filter_valid_time(
        filter_valid_latency(answered(filter_with_cache_key(lines)))
    ).select(*ENTRY_KEY_COLUMNS, *EVENT_ORDER, "outcome", "latency")
    is_paired = col("at") - col("miss.at") < seconds_to_micros(ttl_seconds)
    return (
        _with_previous_max(
            events, "miss", when(has_outcome(MISS), struct(*EVENT_ORDER, "latency"))
        )
        .filter(has_outcome(HIT))
        .groupBy("experiment")
        .agg(
            count("*").alias("n_hits"),
            count_if(is_paired).alias("n_paired"),
            null_to_zero(
                F.sum(when(is_paired, col("miss.latency") - col("latency")))
            ).alias("saved_s"),
        )
    )


def reuse_gaps(
    lines: DataFrame, bucket_bounds: Sequence[int] = GAP_CLASSES
) -> DataFrame:
    """Build a histogram, per traffic distribution, of the time between consecutive accesses to the same entry."""
    events = filter_valid_time(
        filter_experiment_lines(filter_with_cache_key(lines))
    ).select(*ENTRY_KEY_COLUMNS, *EVENT_ORDER)
    gap = col("at") - col("previous")
    gap_bucket = coalesce(
        *(
            when(gap >= seconds_to_micros(seconds), seconds)
            for seconds in sorted(bucket_bounds, reverse=True)
        )
    )
    distribution_window = Window.partitionBy("distribution")
    return (
        _with_previous_max(events, "previous", col("at"))
        .filter(col("previous").isNotNull())
        .groupBy(
            parse_distribution(col("experiment")).alias("distribution"),
            gap_bucket.alias("gap_from_s"),
        )
        .agg(count("*").alias("n_gaps"))
        .withColumn(
            "cumulative_share",
            F.sum("n_gaps").over(distribution_window.orderBy("gap_from_s"))
            / F.sum("n_gaps").over(distribution_window),
        )
    )


def _compute_peak_load(
    lines: DataFrame, weight: Column, fallback_weight: Column, ttl_seconds: float
) -> DataFrame:
    """Return, per experiment, ``n_keys`` written, the ``peak`` total weight of live keys, and when it first occurred.

    ``n_guessed`` counts the keys whose weight is null; these use ``fallback_weight`` instead.
    """
    ttl_micros = seconds_to_micros(ttl_seconds)
    event_time = col("at")
    previous_time = col("previous")
    delta = col("change")
    writes = filter_valid_time(
        filter_by_outcome(filter_experiment_lines(filter_with_cache_key(lines)), MISS)
    ).select(*ENTRY_KEY_COLUMNS, *EVENT_ORDER)
    # Each write covers only the interval by which it extends the key's lifetime, so overlaps are not double-counted.
    ttl_extensions = materialize(
        _with_previous_max(writes, "previous", event_time)
        .filter(~previous_time.eqNullSafe(event_time))
        .select(
            "experiment",
            event_time,
            previous_time,
            weight.alias("weight"),
            fallback_weight.alias("guess"),
        )
    )
    deltas = _to_interval_deltas(
        ttl_extensions,
        greatest(event_time, previous_time + ttl_micros),
        event_time + ttl_micros,
    ).select(
        "experiment",
        "moment",
        (delta * coalesce("weight", "guess")).alias("change"),
        col("weight").isNull().alias("is_guessed"),
        (previous_time.isNull() & (delta > 0)).alias("is_new_key"),
    )
    return (
        with_running_aggregates(
            deltas, ["experiment"], ["moment"], {"load": running_sum("change")}
        )
        .groupBy("experiment", "load")
        .agg(
            count_if("is_new_key").alias("n_keys"),
            count_if(col("is_new_key") & col("is_guessed")).alias("n_guessed"),
            F.min("moment").alias("moment"),
        )
        .groupBy("experiment")
        .agg(
            F.sum("n_keys").alias("n_keys"),
            F.sum("n_guessed").alias("n_guessed"),
            F.max("load").alias("peak"),
            timestamp_micros(max_by("moment", "load")).alias("peak_at"),
        )
    )


def peak_live_keys(
    lines: DataFrame, ttl_seconds: float = defaults.TTL_SECONDS
) -> DataFrame:
    """Return the peak number of unexpired keys in each experiment, assuming no evictions."""
    return (
        _compute_peak_load(lines, lit(1), lit(1), ttl_seconds)
        .drop("n_guessed")
        .withColumnRenamed("peak", "peak_keys")
    )


def estimate_peak_memory(
    lines: DataFrame,
    stored_results: DataFrame,
    ttl_seconds: float = defaults.TTL_SECONDS,
) -> DataFrame:
    """Estimate each experiment's peak bytes of live results and their share of the memory limit in its name.

    Logs contain no responses, so an entry's size is estimated as the mean size of stored results of its query type.
    If the store has none, it falls back to the key length plus the mean size of all stored payloads, and the key is
    counted in ``n_guessed_keys``. Store overhead is excluded. Far below the limit, the eviction policy has no effect.
    """
    query_type = coalesce(key_query_type(), lit("other"))
    size_aggregates = ceil(avg(entry_bytes())).alias("entry"), ceil(
        avg(octet_length("payload"))
    ).alias("payload")
    # Collects one row per query type, one for all other keys, and one for the whole store.
    mean_sizes = (
        stored_results.withColumn("kind", query_type)
        .rollup("kind")
        .agg(*size_aggregates)
        .collect()
    )
    size_by_type = create_map(
        *(
            lit(value)
            for row in mean_sizes
            if row.kind
            for value in (row.kind, row.entry)
        )
    )
    fallback_bytes = octet_length("cache_key") + sum(
        row.payload or 0 for row in mean_sizes if not row.kind
    )
    limit_bytes = parse_memory_bytes(parse_factors(col("experiment"))["memory"])
    return _compute_peak_load(
        lines,
        try_element_at(size_by_type.cast("map<string, long>"), query_type),
        fallback_bytes,
        ttl_seconds,
    ).select(
        "experiment",
        col("peak").alias("peak_bytes"),
        limit_bytes.alias("limit_bytes"),
        try_divide("peak", limit_bytes).alias("share_of_limit"),
        col("n_guessed").alias("n_guessed_keys"),
    )


def rolling_hit_rate(lines: DataFrame, window_seconds: float = 60) -> DataFrame:
    """For each hit or miss, return the count and hit rate of such events in the trailing window.

    A sliding window frame would re-aggregate the whole window for every row. Instead, each event is added once
    and subtracted once, so the cost is independent of the number of events in the window.
    """
    event_time, delta = col("at"), col("change")
    deltas = _to_interval_deltas(
        filter_valid_time(answered(lines)),
        event_time,
        event_time + seconds_to_micros(window_seconds),
    ).select(
        "experiment", "line_id", "moment", "change", has_outcome(HIT).alias("is_hit")
    )
    running_totals = {
        "n_window": running_sum(delta),
        "hits": running_sum(delta * col("is_hit").cast("int")),
    }
    return (
        with_running_aggregates(
            deltas, ["experiment"], ["moment"], running_totals, row_id="line_id"
        )
        .filter(delta > 0)
        .select(
            "line_id",
            "experiment",
            "n_window",
            (col("hits") / col("n_window")).alias("hit_rate"),
        )
    )


def warmup_curve(lines: DataFrame, step_seconds: float = 10) -> DataFrame:
    """Return each experiment's per-step and cumulative hit rate, starting from its first hit or miss."""
    events = filter_valid_time(answered(lines))
    start_times = materialize(
        events.groupBy("experiment").agg(F.min("at").alias("start"))
    )
    cumulative_window = Window.partitionBy("experiment").orderBy("step")
    hits, misses = (F.sum(name).over(cumulative_window) for name in ("hits", "misses"))
    return (
        lookup(events, broadcast_if_small(start_times), ["experiment"])
        .groupBy(
            "experiment",
            floor((col("at") - col("start")) / seconds_to_micros(step_seconds)).alias(
                "step"
            ),
        )
        .agg(*hit_and_miss_counts())
        .withColumns(
            {"hit_rate": hit_rate(), "cumulative_hit_rate": hits / (hits + misses)}
        )
    )


def hit_rate_by_query_and_zone(lines: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate hit rate and miss latency by each key's query type and first zone; malformed keys are ``other``."""
    group_keys = {
        "distribution": parse_distribution(col("file_name")),
        "query_type": coalesce("query_type", lit("other")),
        "zone_id": coalesce("zone_a", lit("")),
    }
    totals = (
        with_outcome_and_latency(with_key_parts(answered(lines)))
        .groupBy(*(value.alias(name) for name, value in group_keys.items()))
        .agg(*hit_and_miss_counts(), mean_latency(MISS).alias("avg_miss_time"))
    )
    return totals.join(zones, "zone_id", "left").select(
        *group_keys,
        "zone_name",
        "hits",
        "misses",
        hit_rate().alias("hit_rate"),
        "avg_miss_time"
    )
