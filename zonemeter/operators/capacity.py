"""Cache capacity analysis based on reuse distances, which avoids replaying the log for each cache size.

An LRU cache still holds a key if the number of distinct keys requested since its last access is below the capacity
(Mattson et al., 1970). Each request between two accesses adds a distinct key unless it is itself a reuse within that
interval. The reuse distance is therefore the number of intervening requests minus the number of nested reuses.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    count,
    explode,
    expr,
    length,
    lit,
    map_from_entries,
    map_keys,
    sequence,
    struct,
    try_element_at,
    when,
)

from zonemeter import defaults
from zonemeter.functions.numeric import null_to_zero
from zonemeter.functions.times import seconds_to_micros
from zonemeter.operators.cache_behaviour import ENTRY_KEY_COLUMNS
from zonemeter.operators.events import (
    EVENT_ORDER,
    filter_with_cache_key,
    filter_experiment_lines,
    filter_valid_time,
)
from zonemeter.plans.lineage import materialize
from zonemeter.plans.nesting import POSITIONS_PER_BLOCK, with_nested_count
from zonemeter.plans.running import running_max, running_sum, with_running_aggregates


def _number_requests(lines: DataFrame, task_rows: int) -> DataFrame:
    """Assign a 1-based ``position`` within each experiment to lines with a valid timestamp and a cache key."""
    requests = filter_valid_time(
        filter_experiment_lines(filter_with_cache_key(lines))
    ).select(*ENTRY_KEY_COLUMNS, *EVENT_ORDER)
    aggregates = {"position": running_sum(lit(1))}
    numbered = with_running_aggregates(
        requests,
        ["experiment"],
        EVENT_ORDER,
        aggregates,
        row_id="line_id",
        band_rows=task_rows,
    )
    return materialize(numbered.drop("line_id"))


def _compute_reuse_distances(
    requests: DataFrame, ttl_seconds: float, task_rows: int
) -> DataFrame:
    previous_access = {"start": running_max("position"), "used_at": running_max("at")}
    reuses = (
        with_running_aggregates(
            requests,
            ENTRY_KEY_COLUMNS,
            ["position"],
            previous_access,
            earlier_only=True,
            band_rows=task_rows,
        )
        .filter(col("at") - col("used_at") < seconds_to_micros(ttl_seconds))
        .select("experiment", "start", col("position").alias("end"))
    )
    distance = col("end") - col("start") - 1 - col("nested")
    return with_nested_count(reuses, ["experiment"], task_rows).select(
        "experiment", distance.alias("distance")
    )


def capacity_curve(
    lines: DataFrame,
    ttl_seconds: float = defaults.TTL_SECONDS,
    task_rows: int = POSITIONS_PER_BLOCK,
) -> DataFrame:
    """Return the request count, and the count and share of reuses that fit, per experiment and ``capacity`` (1, 2, 4, ...).

    A request is a line with a valid timestamp and a cache key, regardless of outcome; timestamp ties are broken by
    ``line_id``. It is a reuse if its key was last requested less than ``ttl_seconds`` earlier, and fits if its reuse
    distance is below the capacity. The curve ends at the first capacity that fits all reuses. Each task processes
    about ``task_rows`` rows of an experiment, regardless of key or timestamp skew.
    """
    requests = _number_requests(lines, task_rows)
    distance = col("distance")
    log2_capacity = (
        when(distance > 0, length(F.bin(distance))).otherwise(0).alias("doublings")
    )
    reuse_counts = (
        _compute_reuse_distances(requests, ttl_seconds, task_rows)
        .groupBy("experiment", log2_capacity)
        .count()
    )
    # Each experiment has at most 64 rows from here on.
    counts_by_exponent = map_from_entries(
        collect_list(struct("doublings", "count"))
    ).alias("reuses")
    exponents = sequence(lit(0), null_to_zero(array_max(map_keys("reuses"))))
    cumulative_window = Window.partitionBy("experiment").orderBy("doublings")
    return (
        requests.groupBy("experiment")
        .agg(count("*").alias("n_requests"))
        .join(
            reuse_counts.groupBy("experiment").agg(counts_by_exponent),
            "experiment",
            "left",
        )
        .withColumn("doublings", explode(exponents))
        .select(
            "experiment",
            expr("shiftleft(1L, doublings)").alias("capacity"),
            "n_requests",
            null_to_zero(
                F.sum(try_element_at("reuses", "doublings")).over(cumulative_window)
            ).alias("n_within"),
        )
        .withColumn("share", col("n_within") / col("n_requests"))
    )
