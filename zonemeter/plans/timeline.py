"""Sessionization: group each key's events into sessions separated by a long gap.

Events that start in the same time slot, whose length is the maximum gap, always share a session, so they
are pre-aggregated before any shuffle. The rows left per key are bounded by the length of its history, not
by its number of events. Times are integer microseconds.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from zonemeter.functions.numeric import floor_to_multiple


def time_slot(time: Column, max_gap: int) -> Column:
    return floor_to_multiple(time, max_gap)


def _span_aggregates() -> list[Column]:
    return [
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("n").alias("n"),
    ]


def events_to_spans(events: DataFrame, keys: Sequence[str], time: Column) -> DataFrame:
    """Convert each row to a single-event span."""
    return events.select(
        *keys, time.alias("start"), time.alias("end"), lit(1).cast("long").alias("n")
    )


def merge_spans(spans: DataFrame, keys: Sequence[str], max_gap: int) -> DataFrame:
    """Merge each key's spans (``start``, ``end``, ``n``) that are at most ``max_gap`` apart, summing ``n``."""
    if max_gap <= 0:
        raise ValueError("the allowed gap must be positive")
    window = Window.partitionBy(*keys).orderBy("start")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy(*keys, time_slot(col("start"), max_gap))
        .agg(*_span_aggregates())
        .withColumn(
            "_opens", coalesce(col("start") - previous_max_end > max_gap, lit(True))
        )
        .withColumn("_spell", count_if("_opens").over(window))
        .groupBy(*keys, "_spell")
        .agg(*_span_aggregates())
        .drop("_spell")
    )
