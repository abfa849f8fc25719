"""Serve requests from the result store and compute results that are missing or expired."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from zonemeter import defaults
from zonemeter.functions.keys import PARAMETER_COLUMNS, cache_key
from zonemeter.functions.responses import error_payload
from zonemeter.functions.times import (
    to_epoch_micros,
    iso_text,
    seconds_to_micros,
    timestamp_at,
)
from zonemeter.operators.answers import build_query_responses
from zonemeter.operators.requests import (
    STATUS_OK,
    get_distinct_queries,
    filter_valid_requests,
    with_cache_key,
    with_status,
)
from zonemeter.operators.scores import ZoneScores
from zonemeter.operators.stored_results import is_live
from zonemeter.plans.joins import lookup
from zonemeter.plans.lifetimes import with_covering_write
from zonemeter.plans.lineage import (
    materialize,
    materialize_with_metrics,
    run_concurrently,
)

STORE_COLUMNS = ("cache_key", "payload", "computed_at", "n")


def _normalize_store_rows(stored: DataFrame) -> DataFrame:
    """Select ``STORE_COLUMNS``, adding a null building count ``n`` to externally computed results, which lack it."""
    with_count = (
        stored
        if "n" in stored.columns
        else stored.withColumn("n", lit(None).cast("long"))
    )
    return with_count.select(*STORE_COLUMNS)


@dataclass(frozen=True)
class ServingResult:
    """Request ``outcomes``, held separately from the payloads of the ``stored`` and ``computed`` results."""

    outcomes: DataFrame
    stored: DataFrame
    computed: DataFrame

    def responses(self) -> DataFrame:
        """Return the ``outcome`` and result (``STORE_COLUMNS``) of each request."""
        results = self.stored.drop("computed_at").withColumn("was_stored", lit(True))
        results = results.unionByName(
            self.computed.withColumn("was_stored", lit(False))
        )
        return (
            lookup(self.outcomes, results, ["cache_key", "was_stored"], "left")
            .withColumn("payload", coalesce("payload", error_payload(col("status"))))
            .select("request_id", "served_at", "outcome", *STORE_COLUMNS)
        )

    def results(self) -> DataFrame:
        """Return the results to upsert into the store: the latest miss per key. Error payloads are never stored."""
        misses = self.outcomes.filter(col("outcome") == "miss")
        latest = misses.groupBy("cache_key").agg(
            F.max("computed_at").alias("computed_at")
        )
        return self.computed.join(latest, "cache_key", "left").select(*STORE_COLUMNS)

    def log_lines(self) -> DataFrame:
        """Return one event log line per request. ``t_res`` is null because batch serving has no response times."""
        return self.outcomes.select(
            iso_text(col("served_at")).alias("ts_text"),
            col("outcome").alias("evento"),
            "cache_key",
            lit(None).cast("double").alias("t_res"),
        )


def _lookup_in_store(
    incoming: DataFrame, stored: DataFrame, ttl_micros: int
) -> DataFrame:
    """Deduplicate requests, add each key's ``stored_at``, and set ``outcome`` for store hits and invalid requests."""
    is_valid = col("status") == STATUS_OK
    is_hit = is_valid & (
        unix_micros("served_at") < unix_micros("computed_at") + ttl_micros
    )
    keyed = with_cache_key(incoming.distinct())
    return lookup(
        keyed, stored.select("cache_key", "computed_at"), ["cache_key"], "left"
    ).withColumns(
        {
            "stored_at": unix_micros("computed_at"),
            "outcome": when(is_hit, "hit").when(~is_valid, "error"),
            "computed_at": when(is_hit, col("computed_at")),
            "was_stored": when(is_hit, True),
        }
    )


def _prune_stored_results(stored: DataFrame, lookups: DataFrame) -> DataFrame:
    """Filter out results older than those of every key with a hit, to avoid shuffling their payloads."""
    keys = lookups.groupBy("cache_key").agg(
        when(bool_or("was_stored"), F.min("stored_at")).alias("since")
    )
    cutoff = keys.agg(F.min("since")).first()[0]
    if cutoff is None:
        return stored.limit(0)
    return stored.filter(
        col("computed_at").isNull() | (col("computed_at") >= timestamp_at(cutoff))
    )


def _compute_uncached_responses(requests: DataFrame, scores: ZoneScores) -> DataFrame:
    """Compute one response per cache key. The key is derived from the parameters, so it is rebuilt after the shuffles."""
    responses = build_query_responses(
        get_distinct_queries(requests).drop("cache_key"), scores
    )
    return responses.select(cache_key().alias("cache_key"), "payload", "n", "status")


def _resolve_uncached_outcomes(requests: DataFrame, ttl_micros: int) -> DataFrame:
    """Resolve the outcomes of valid requests with no live stored result. Each miss caches its key for one TTL."""
    events = requests.select(
        "cache_key", unix_micros("served_at").alias("at"), col("request_id").alias("id")
    )
    return with_covering_write(events, ["cache_key"], [ttl_micros]).select(
        col("id").alias("request_id"),
        timestamp_micros("at").alias("served_at"),
        when(col("id") == col("write_id"), "miss").otherwise("hit").alias("outcome"),
        "cache_key",
        timestamp_micros("write_at").alias("computed_at"),
        lit(False).alias("was_stored"),
        lit(STATUS_OK).alias("status"),
    )


def _mark_failed_requests(outcomes: DataFrame, failed: DataFrame) -> DataFrame:
    """Mark every request for a failed key as an error, since there is no result to reuse."""
    has_failed = col("failure").isNotNull()
    joined = lookup(
        outcomes,
        failed.select("cache_key", col("status").alias("failure")),
        ["cache_key"],
        "left",
    )
    updates = {
        "outcome": when(has_failed, "error").otherwise(col("outcome")),
        "status": coalesce("failure", "status"),
        **{
            name: when(~has_failed, col(name)) for name in ("computed_at", "was_stored")
        },
    }
    return joined.withColumns(updates).select(outcomes.columns)


def serve_requests(
    requests: DataFrame,
    stored: DataFrame,
    scores: ZoneScores,
    ttl_seconds: float = defaults.TTL_SECONDS,
    clock: str = "ts",
) -> ServingResult:
    """Serve requests in the order of the timestamp column named by ``clock``.

    A request is a ``hit`` if it comes less than ``ttl_seconds`` after its key was last computed, and
    otherwise a ``miss`` that computes it; hits do not extend the TTL. An invalid request is an
    ``error`` with an error payload, and neither reads nor writes the store. The same applies to a
    request whose computed response would be too large for a row.
    """
    ttl_micros = seconds_to_micros(ttl_seconds)
    is_valid = col("status") == STATUS_OK
    incoming = requests.select(
        "request_id", col(clock).alias("served_at"), *PARAMETER_COLUMNS
    )
    # Adding zero normalizes -0.0 to 0.0, so both thresholds share a cache key.
    incoming = incoming.withColumn("confidence_min", col("confidence_min") + 0.0)
    incoming = materialize(with_status(incoming, scores.zones))
    # Valid requests skip the lookup once the latest stored result has expired. They are deduplicated when sorted by key.
    max_computed_at = lit(
        stored.agg(F.max(unix_micros("computed_at"))).first()[0]
    ).cast("long")
    store_expired = max_computed_at.isNull() | (
        unix_micros("served_at") >= max_computed_at + ttl_micros
    )
    skip_lookup = is_valid & col("served_at").isNotNull() & store_expired
    lookups = materialize(
        _lookup_in_store(incoming.filter(~skip_lookup), stored, ttl_micros)
    )
    bypassed = with_cache_key(incoming.filter(skip_lookup))
    is_unresolved = col("outcome").isNull()
    uncached = bypassed.union(lookups.filter(is_unresolved).select(bypassed.columns))
    resolved = lookups.filter(~is_unresolved)

    def compute_responses() -> tuple[DataFrame, dict]:
        return materialize_with_metrics(
            _compute_uncached_responses(uncached, scores), failures=count_if(~is_valid)
        )

    def resolve_outcomes() -> DataFrame:
        return materialize(_resolve_uncached_outcomes(uncached, ttl_micros))

    outcomes, (responses, metrics) = run_concurrently(
        requests.sparkSession, (resolve_outcomes, compute_responses)
    )
    if metrics["failures"]:
        outcomes = _mark_failed_requests(outcomes, responses.filter(~is_valid))
    computed = responses.filter(is_valid).drop("status")
    return ServingResult(
        outcomes.union(resolved.select(outcomes.columns)),
        _prune_stored_results(_normalize_store_rows(stored), lookups),
        computed,
    )


def refresh_results(
    stored: DataFrame,
    requests: DataFrame,
    scores: ZoneScores,
    as_of: datetime,
    ttl_seconds: float = defaults.TTL_SECONDS,
) -> DataFrame:
    """Return the store refreshed at ``as_of`` to cover every valid request, with the ``action`` taken per key.

    Live results are ``kept`` unchanged, whether requested or not. Only requested keys that are stale
    (``refreshed``) or missing (``added``) are computed, and only their zones are joined to buildings.
    A key whose response does not fit in a row is marked ``too_large`` and should not be stored.
    """
    stored = _normalize_store_rows(stored)
    live = is_live(as_of, ttl_seconds)
    pending_queries = (
        get_distinct_queries(filter_valid_requests(requests, scores.zones))
        .join(stored.select("cache_key", "computed_at"), "cache_key", "left")
        .withColumn(
            "action",
            when(col("computed_at").isNull(), "added").when(~live, "refreshed"),
        )
        .filter(col("action").isNotNull())
        .drop("computed_at")
    )
    action = when(col("status") == STATUS_OK, col("action")).otherwise(col("status"))
    computed = build_query_responses(pending_queries, scores).withColumns(
        {"action": action, "computed_at": timestamp_at(to_epoch_micros(as_of))}
    )
    live_results = stored.filter(live).withColumn("action", lit("kept"))
    return live_results.unionByName(computed.select(live_results.columns))
