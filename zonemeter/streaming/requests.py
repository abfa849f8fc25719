"""Streaming jobs for requests.

TTL and session state is stored in tables and updated by the batch operators. Per-key stateful
functions would send all of a hot key's rows in a micro-batch through a single task.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.streaming import StreamingQuery

from zonemeter import defaults
from zonemeter.functions.times import seconds_to_micros, timestamp_at
from zonemeter.jobs.answering import record_answers
from zonemeter.jobs.result_store import record_served_requests, resolve_stored_results
from zonemeter.operators.requests import with_cache_key
from zonemeter.operators.scores import ZoneScores
from zonemeter.operators.serving import serve_requests
from zonemeter.operators.traffic import (
    mark_duplicates_within_ttl,
    merge_sessions,
    to_single_request_sessions,
)
from zonemeter.plans.joins import lookup
from zonemeter.plans.lineage import materialize, run_concurrently
from zonemeter.sources.table_folder import TOMBSTONE_COLUMN, Commit
from zonemeter.sources.tables import empty_table
from zonemeter.streaming.sink import Sink, get_time_bounds

KEPT_REQUESTS_TABLE = "kept_requests"
LIFETIMES_TABLE = "lifetimes"
SEEN_REQUESTS_TABLE = "seen_requests"
SESSIONS_TABLE = "sessions"


def _start_deduplicated_stream(
    requests: DataFrame, sink: Sink, process_batch: Callable[[Commit, DataFrame], None]
) -> StreamingQuery:
    """Start a stream that passes each request to ``process_batch`` once, however late it is redelivered.

    A redelivered request has its original arrival time. Seen ids are therefore stored in a table instead of
    streaming state, and each batch reads only the ids within its own arrival time range.
    """

    def process_new_requests(commit: Commit, batch_df: DataFrame) -> None:
        new_df = batch_df.dropDuplicates(["request_id"])
        if sink.folder.has_table(SEEN_REQUESTS_TABLE):
            min_ts, max_ts = map(
                timestamp_at, get_time_bounds(batch_df, unix_micros("arrived_at"))
            )
            seen_df = sink.folder.read(SEEN_REQUESTS_TABLE).filter(
                col("arrived_at").between(min_ts, max_ts)
            )
            new_df = new_df.join(seen_df, "request_id", "left_anti")
        new_df = materialize(new_df)
        append_seen_ids = partial(
            commit.append,
            SEEN_REQUESTS_TABLE,
            new_df.select("request_id", "arrived_at"),
        )
        run_concurrently(
            batch_df.sparkSession,
            (append_seen_ids, partial(process_batch, commit, new_df)),
        )

    return sink.start(requests, process_new_requests)


def answer(requests: DataFrame, scores: ZoneScores, sink: Sink) -> StreamingQuery:
    """Append each request's status and answer to ``answers``, and failed requests to ``unanswered_requests``."""
    return _start_deduplicated_stream(
        requests, sink, partial(record_answers, scores=scores)
    )


def serve(
    requests: DataFrame,
    scores: ZoneScores,
    sink: Sink,
    ttl_seconds: float = defaults.TTL_SECONDS,
) -> StreamingQuery:
    """Serve requests in arrival order, maintaining ``responses``, the ``results`` store and the live log."""

    def serve_batch(commit: Commit, batch_df: DataFrame) -> None:
        min_micros, _ = get_time_bounds(batch_df, unix_micros("arrived_at"))
        unexpired_df = resolve_stored_results(sink.folder).filter(
            col("computed_at")
            > timestamp_at(min_micros - seconds_to_micros(ttl_seconds))
        )
        record_served_requests(
            commit,
            serve_requests(
                batch_df, unexpired_df, scores, ttl_seconds, clock="arrived_at"
            ),
            merge=True,
        )

    return _start_deduplicated_stream(requests, sink, serve_batch)


def suppress_repeats(
    requests: DataFrame,
    sink: Sink,
    ttl_seconds: float = defaults.TTL_SECONDS,
    lateness_seconds: float = 0,
) -> StreamingQuery:
    """Deduplicate requests by cache key within the TTL, using event time ``ts``, and append to ``kept_requests``.

    A key is evicted from ``lifetimes`` once event time is ``lateness_seconds`` past its expiry. Until
    then, a request that is older than the key's last retained request counts as a duplicate.
    """
    ttl_micros = seconds_to_micros(ttl_seconds)

    def deduplicate_batch(commit: Commit, batch_df: DataFrame) -> None:
        _, max_micros = get_time_bounds(batch_df, unix_micros("ts"))
        state_df = sink.folder.read_or(
            LIFETIMES_TABLE,
            empty_table(batch_df.sparkSession, "cache_key string, expiry long"),
        )
        candidates_df = lookup(
            with_cache_key(batch_df), state_df, ["cache_key"], "left"
        ).filter(col("expiry").isNull() | (unix_micros("ts") >= col("expiry")))
        deduplicated_df = materialize(
            mark_duplicates_within_ttl(candidates_df, ttl_seconds)
            .filter("kept")
            .select("request_id", "cache_key", "ts")
        )
        updated_state_df = (
            state_df.union(
                deduplicated_df.select("cache_key", unix_micros("ts") + ttl_micros)
            )
            .filter(col("expiry") > max_micros - seconds_to_micros(lateness_seconds))
            .groupBy("cache_key")
            .agg(F.max("expiry").alias("expiry"))
        )
        commit.append(KEPT_REQUESTS_TABLE, deduplicated_df)
        commit.replace(LIFETIMES_TABLE, updated_state_df)

    return sink.start(requests, deduplicate_batch)


def track_sessions(
    requests: DataFrame,
    zones: DataFrame,
    sink: Sink,
    idle_seconds: float = defaults.TTL_SECONDS,
) -> StreamingQuery:
    """Maintain ``sessions``: per-zone session windows over ``ts`` with an inactivity gap of ``idle_seconds``.

    Late requests are never dropped. If a request bridges two sessions, they are merged.
    """
    keys = ["zone_id", "started_at"]
    gap_micros = seconds_to_micros(idle_seconds)

    def merge_batch(commit: Commit, batch_df: DataFrame) -> None:
        min_micros, max_micros = get_time_bounds(batch_df, unix_micros("ts"))
        new_sessions_df = materialize(
            merge_sessions(to_single_request_sessions(batch_df, zones), idle_seconds)
        )
        candidate_sessions_df = (
            sink.folder.read_or(SESSIONS_TABLE, new_sessions_df.limit(0))
            .filter(
                (col("ended_at") > timestamp_at(min_micros - gap_micros))
                & (col("started_at") < timestamp_at(max_micros + gap_micros))
            )
            .join(new_sessions_df.select("zone_id").distinct(), "zone_id", "left_semi")
        )
        merged_df = merge_sessions(
            candidate_sessions_df.unionByName(new_sessions_df), idle_seconds
        )
        changes_df = merged_df.join(
            candidate_sessions_df.select(keys), keys, "full"
        ).withColumn(TOMBSTONE_COLUMN, col("n_requests").isNull())
        commit.upsert(SESSIONS_TABLE, changes_df, keys)

    return _start_deduplicated_stream(
        requests.select("request_id", "ts", "arrived_at", "zone_a"), sink, merge_batch
    )
