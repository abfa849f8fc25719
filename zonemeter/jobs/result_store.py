"""Jobs that update the result store, which is the ``results`` table in their folder.

Each job accepts ``stored`` results as its initial state, so a store can be migrated from elsewhere; the
default is the folder's own table. An interrupted job leaves the previous version of the store readable.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from zonemeter import defaults
from zonemeter.functions.experiments import LIVE_LOG
from zonemeter.jobs.notices import warn_per_row
from zonemeter.operators import serving
from zonemeter.operators.requests import STATUS_TOO_LARGE
from zonemeter.operators.scores import ZoneScores
from zonemeter.operators.stored_results import (
    find_affected_results,
    build_expiry_report,
    is_live,
)
from zonemeter.plans.lineage import (
    materialize,
    materialize_with_metrics,
    run_concurrently,
)
from zonemeter.sources.log_folder import append_to_log
from zonemeter.sources.table_folder import Commit, TableFolder
from zonemeter.sources.tables import SCHEMAS, empty_table

RESULTS_TABLE = "results"
RESPONSES_TABLE = "responses"
OVERSIZED_KEYS_TABLE = "oversized_keys"


def resolve_stored_results(
    store: TableFolder, stored: DataFrame | None = None
) -> DataFrame:
    """Return ``stored`` if provided, otherwise the folder's results table (empty if it does not exist yet)."""
    return (
        store.read_or(
            RESULTS_TABLE, empty_table(store.spark, SCHEMAS["stored_results"])
        )
        if stored is None
        else stored
    )


def record_served_requests(
    commit: Commit,
    served: serving.ServingResult,
    taken_over: DataFrame | None = None,
    merge: bool = False,
) -> None:
    """Append the responses, upsert the computed results, and log one event per request."""
    writes = (
        partial(commit.append, RESPONSES_TABLE, served.responses()),
        partial(
            commit.upsert, RESULTS_TABLE, served.results(), ["cache_key"], taken_over
        ),
        partial(append_to_log, commit, LIVE_LOG, served.log_lines(), merge),
    )
    run_concurrently(commit.folder.spark, writes)


def serve(
    requests: DataFrame,
    scores: ZoneScores,
    store: TableFolder,
    ttl_seconds: float = defaults.TTL_SECONDS,
    stored: DataFrame | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Serve a batch of requests through the store, and return all responses it has served so far.

    Pass a ``run_id`` to make scheduler retries idempotent: repeating a completed run is then a no-op.
    """
    if not (run_id and store.has_run(run_id)):
        with store.commit(run_id) as commit:
            served = serving.serve_requests(
                requests, resolve_stored_results(store, stored), scores, ttl_seconds
            )
            record_served_requests(commit, served, taken_over=stored)
    return store.read(RESPONSES_TABLE)


def refresh(
    requests: DataFrame,
    scores: ZoneScores,
    store: TableFolder,
    as_of: datetime,
    ttl_seconds: float = defaults.TTL_SECONDS,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Compute the requested keys that are missing or stale, and return the updated store with an ``action`` column.

    Keys whose response is too large for a row are listed in ``oversized_keys`` instead of being stored.
    """
    is_oversized = col("action") == STATUS_TOO_LARGE
    refreshed = serving.refresh_results(
        resolve_stored_results(store, stored), requests, scores, as_of, ttl_seconds
    )
    refreshed, observed_metrics = materialize_with_metrics(
        refreshed, oversized=count_if(is_oversized)
    )
    oversized_keys = refreshed.filter(
        is_oversized & lit(bool(observed_metrics["oversized"]))
    ).select("cache_key")
    with store.commit() as commit:
        commit.replace(RESULTS_TABLE, refreshed.filter(~is_oversized).drop("action"))
        commit.replace(OVERSIZED_KEYS_TABLE, oversized_keys)
    warn_per_row(oversized_keys, "a response is too large to be stored")
    return refreshed.filter(~is_oversized)


def invalidate(
    new_buildings: DataFrame,
    zones: DataFrame,
    store: TableFolder,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Delete only the results affected by newly delivered buildings, and return their keys."""
    stored = resolve_stored_results(store, stored)
    affected_keys = materialize(find_affected_results(stored, new_buildings, zones))
    with store.commit() as commit:
        commit.replace(
            RESULTS_TABLE, stored.join(affected_keys, "cache_key", "left_anti")
        )
    return affected_keys


def expire(
    store: TableFolder,
    as_of: datetime,
    ttl_seconds: float = defaults.TTL_SECONDS,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Evict expired results, and return the entries and bytes retained and freed for each query type."""
    stored = resolve_stored_results(store, stored)
    with store.commit() as commit:
        commit.replace(RESULTS_TABLE, stored.filter(is_live(as_of, ttl_seconds)))
    return build_expiry_report(stored, as_of, ttl_seconds)
