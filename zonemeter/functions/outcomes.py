"""Column expressions and report aggregates for the outcomes and latencies of logged events."""

from pyspark.sql import Column
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, upper, when

from zonemeter.functions.numeric import safe_divide, rounded_ratio
from zonemeter.functions.text import strip

HIT, MISS, ERROR = "HIT", "MISS", "ERROR"

# Replaces a latency of exactly zero, which cannot be plotted on a log scale.
MIN_LATENCY = 0.000001

COLLECTOR_RATE_PLACES = 4


def outcome(evento: Column) -> Column:
    """Normalize a logged outcome by trimming and uppercasing it. Unknown outcomes are kept."""
    return (
        when(evento == "miss", MISS)
        .when(evento == "hit", HIT)
        .otherwise(upper(strip(evento)))
    )


def replace_zero_latency(latency: Column) -> Column:
    return when(latency == 0, MIN_LATENCY).otherwise(latency)


def has_outcome(*outcomes: str) -> Column:
    return col("outcome").isin(*outcomes)


def hit_and_miss_counts() -> list[Column]:
    """Return the ``hits`` and ``misses`` aggregates over the ``outcome`` column."""
    return [
        count_if(has_outcome(HIT)).alias("hits"),
        count_if(has_outcome(MISS)).alias("misses"),
    ]


def mean_latency(target_outcome: str) -> Column:
    """Return an aggregate for the mean ``latency`` of one outcome, or 0 if there are no samples."""
    return coalesce(avg(when(has_outcome(target_outcome), col("latency"))), lit(0.0))


def mean_latencies() -> list[Column]:
    return [
        mean_latency(HIT).alias("avg_hit_time"),
        mean_latency(MISS).alias("avg_miss_time"),
    ]


def hit_rate() -> Column:
    """Return ``hits / (hits + misses)``, or 0 if both are zero. Errors are excluded."""
    return safe_divide(col("hits"), col("hits") + col("misses"))


def collector_counters() -> list[Column]:
    """Return aggregates that match the collector's counters, which only recognize exact lowercase ``evento`` values."""
    hits, misses, errors = (
        count_if(col("evento") == name) for name in ("hit", "miss", "error")
    )
    return [
        count("*").alias("n_rows"),
        hits.alias("hits"),
        misses.alias("misses"),
        errors.alias("errors"),
        rounded_ratio(hits, hits + misses, COLLECTOR_RATE_PLACES).alias("hit_rate"),
    ]
