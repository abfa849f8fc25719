"""Streaming jobs for metric messages.

Late messages are never dropped, so there are no watermarks. Aggregation state grows with the
number of elapsed minutes, not with the number of messages.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from zonemeter.functions.text import strip
from zonemeter.functions.times import seconds_to_micros, timestamp_at
from zonemeter.jobs.log_upkeep import record_messages
from zonemeter.operators import metrics
from zonemeter.operators.requests import with_cache_key
from zonemeter.plans.lineage import materialize
from zonemeter.sources.table_folder import TOMBSTONE_COLUMN, Commit
from zonemeter.streaming.sink import Sink, get_time_bounds

COUNTERS_TABLE = "counters"
MINUTES_TABLE = "minutes"
ALERTS_TABLE = "alerts"
SIGHTINGS_TABLE = "sightings"
UNREPORTED_REQUESTS_TABLE = "unreported_requests"


def ingest(messages: DataFrame, sink: Sink) -> StreamingQuery:
    """Append accepted messages to the folder's live CSV log, and the others to ``rejected_messages``."""
    return sink.start(
        metrics.flatten_messages(messages), partial(record_messages, merge=True)
    )


def collect(raw_messages: DataFrame, sink: Sink) -> StreamingQuery:
    """Ingest raw JSON lines from the ``value`` column like ``ingest``, adding an id and the micro-batch timestamp.

    The timestamp is checkpointed before the batch starts, so a replay assigns the same one. Blank
    lines are skipped.
    """

    def write_batch(commit: Commit, batch_df: DataFrame) -> None:
        with_ids_df = batch_df.withColumn(
            "message_id", xxhash64(lit(commit.name), monotonically_increasing_id())
        )
        record_messages(commit, with_ids_df, merge=True)

    timestamped_df = raw_messages.select(
        col("value").alias("body"), current_timestamp().alias("received_at")
    )
    return sink.start(
        metrics.flatten_messages(timestamped_df.filter(strip(col("body")) != "")),
        write_batch,
    )


def publish_counters(messages: DataFrame, sink: Sink) -> StreamingQuery:
    """Maintain ``counters``: a single row with running message, hit, miss and error counts and the hit rate."""
    counters_df = metrics.compute_message_counters(messages)
    return sink.start(
        counters_df,
        lambda commit, batch_df: commit.replace(COUNTERS_TABLE, batch_df),
        "complete",
    )


def publish_minutes(messages: DataFrame, sink: Sink) -> StreamingQuery:
    """Maintain ``minutes``: a dashboard row per one-minute tumbling window, updated when late messages arrive."""
    return sink.upsert(
        metrics.compute_minute_metrics(messages), MINUTES_TABLE, "minute_start"
    )


def raise_alerts(
    messages: DataFrame, sink: Sink, min_errors: int = 3, min_share: float = 0.2
) -> StreamingQuery:
    """Maintain ``alerts``: one-minute sliding windows that meet the error count and error rate thresholds.

    An alert is retracted if later messages bring its error rate below ``min_share``.
    """
    candidates_df = metrics.compute_error_windows(messages).filter(
        col("n_errors") >= min_errors
    )
    return sink.upsert(
        candidates_df.withColumn(TOMBSTONE_COLUMN, col("error_share") < min_share),
        ALERTS_TABLE,
        "window_start",
    )


def find_unreported(
    requests: DataFrame, messages: DataFrame, sink: Sink, wait_seconds: float = 6
) -> StreamingQuery:
    """Maintain ``unreported_requests``: requests with no message for their key within ``wait_seconds`` of arrival.

    A request is inserted immediately and deleted when its message arrives, however late. A stream-stream
    join would instead produce every request-message pair for a hot key, drop late rows, and delay
    the most recent requests until its watermark advances.
    """
    wait_micros = seconds_to_micros(wait_seconds)
    keyed_requests_df = with_cache_key(requests).select(
        "request_id", "cache_key", "arrived_at"
    )
    accepted_df = metrics.accepted(metrics.flatten_messages(messages))
    keyed_messages_df = accepted_df.select(
        "cache_key", unix_micros("received_at").alias("at")
    )

    def reconcile_batch(commit: Commit, batch_df: DataFrame) -> None:
        is_message = col("request_id").isNull()
        min_micros, max_micros = get_time_bounds(
            batch_df, coalesce("at", unix_micros("arrived_at"))
        )
        new_requests_df = batch_df.filter(~is_message).select(keyed_requests_df.columns)
        unreported_df = sink.folder.read_or(
            UNREPORTED_REQUESTS_TABLE, new_requests_df.limit(0)
        )
        pending_df = unreported_df.filter(
            col("arrived_at").between(
                timestamp_at(min_micros - wait_micros), timestamp_at(max_micros)
            )
        )
        new_reports_df = materialize(
            metrics.aggregate_key_reports(batch_df.filter(is_message), wait_micros)
        )
        existing_reports_df = sink.folder.read_or(
            SIGHTINGS_TABLE, new_reports_df.limit(0)
        ).filter(
            col("slot").between(min_micros - wait_micros, max_micros + wait_micros)
        )
        # Insert new requests that are unreported, and delete pending requests that are now reported.
        candidates_df = new_requests_df.withColumn(
            TOMBSTONE_COLUMN, lit(False)
        ).unionByName(pending_df.withColumn(TOMBSTONE_COLUMN, lit(True)))
        flagged_df = metrics.with_reported_flag(
            candidates_df, new_reports_df.unionByName(existing_reports_df), wait_micros
        )
        changes_df = (
            flagged_df.filter(col("reported") == col(TOMBSTONE_COLUMN))
            .drop("reported")
            .distinct()
        )
        commit.append(SIGHTINGS_TABLE, new_reports_df)
        commit.upsert(UNREPORTED_REQUESTS_TABLE, changes_df, ["request_id"])

    return sink.start(
        keyed_requests_df.unionByName(keyed_messages_df, allowMissingColumns=True),
        reconcile_batch,
    )
