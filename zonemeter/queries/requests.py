"""Queries for zone requests and the result store."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from zonemeter.jobs import answering, result_store, training
from zonemeter.operators import answers, requests, sketches, stored_results, traffic
from zonemeter.operators.scores import ZoneScores
from zonemeter.sources.deliveries import parse_delivery
from zonemeter.sources.table_folder import TableFolder
from zonemeter.sources.tables import read_table, read_tables

# Snapshot timestamp of the result store, and the last day of recorded traffic.
STORE_SAVED_AT = datetime(2025, 3, 3, tzinfo=UTC)
LAST_DAY = datetime(2025, 3, 9, tzinfo=UTC)


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zone_requests")


def _read_stored_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_results")


def _load_zone_scores(spark: SparkSession, data_dir: str) -> ZoneScores:
    return ZoneScores.of_buildings(*read_tables(spark, data_dir, "buildings", "zones"))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request and report the reason for any failure."""
    return requests.validate_requests(
        *read_tables(spark, data_dir, "zone_requests", "zones")
    )


def request_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cache key for each request."""
    return requests.get_request_keys(_read_requests(spark, data_dir))


def q4_compare_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the denser zone of each pair in the comparison requests."""
    return answers.compare_densities(
        _read_requests(spark, data_dir), _load_zone_scores(spark, data_dir)
    )


def answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer all requests across the five query types and return the output table."""
    output = TableFolder.scratch(spark, "answers")
    return answering.answer(
        _read_requests(spark, data_dir), _load_zone_scores(spark, data_dir), output
    ).drop("status")


def encode_nested_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode comparison and histogram responses as both structs and JSON."""
    nested_requests = _read_requests(spark, data_dir).filter(
        col("query_type").isin("q4", "q5")
    )
    return answers.encode_responses(nested_requests, _load_zone_scores(spark, data_dir))


def approx_threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the requested counts to within 1% from a stored sketch of each zone's confidence scores."""
    summaries = sketches.confidence_summaries(
        *read_tables(spark, data_dir, "buildings", "zones")
    )
    stored_summaries = TableFolder.scratch(spark, "summaries").publish(
        "confidence_summaries", summaries
    )
    return sketches.estimate_counts(_read_requests(spark, data_dir), stored_summaries)


def serve_requests_cached(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve requests through the result store and return each cache outcome, with the building count for misses."""
    store = TableFolder.scratch(spark, "store")
    cached_results = _read_stored_results(spark, data_dir)
    responses = result_store.serve(
        _read_requests(spark, data_dir),
        _load_zone_scores(spark, data_dir),
        store,
        stored=cached_results,
    )
    count_on_miss = when(col("outcome") == "miss", col("n"))
    return responses.select(
        "request_id", "cache_key", "outcome", "computed_at", count_on_miss.alias("n")
    )


def refresh_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute results for requested keys that are missing or stale, and return the updated store."""
    refreshed = result_store.refresh(
        _read_requests(spark, data_dir),
        _load_zone_scores(spark, data_dir),
        TableFolder.scratch(spark, "store"),
        STORE_SAVED_AT,
        stored=_read_stored_results(spark, data_dir),
    )
    return refreshed.select("cache_key", "action", "computed_at", "payload", "n")


def decode_stored_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the result store into typed columns and flag invalid entries."""
    return stored_results.decode_results(_read_stored_results(spark, data_dir))


def audit_stored_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored building counts with the actual counts."""
    return stored_results.audit_results(
        _read_stored_results(spark, data_dir), _load_zone_scores(spark, data_dir)
    )


def invalidate_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalidate stored results affected by newly delivered buildings and return the removed entries."""
    lines, zones = read_tables(spark, data_dir, "building_lines", "zones")
    store = TableFolder.scratch(spark, "store")
    return result_store.invalidate(
        parse_delivery(lines).rows, zones, store, _read_stored_results(spark, data_dir)
    )


def expire_stored_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evict expired results from the store and report what is retained and freed."""
    return result_store.expire(
        TableFolder.scratch(spark, "store"),
        STORE_SAVED_AT,
        stored=_read_stored_results(spark, data_dir),
    )


def dedupe_ttl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each request to the request whose result could serve it within the TTL."""
    return traffic.mark_duplicates_within_ttl(_read_requests(spark, data_dir)).drop(
        "ts"
    )


def ttl_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cache hit rate for five candidate TTLs."""
    return traffic.ttl_sweep(_read_requests(spark, data_dir))


def key_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cache keys by descending request count to show traffic skew."""
    return traffic.key_popularity(_read_requests(spark, data_dir))


def zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply request count by building count per zone to identify zones worth precomputing."""
    return traffic.zone_demand(
        *read_tables(spark, data_dir, "zone_requests", "buildings", "zones")
    )


def request_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly request arrival delays for tuning stream watermarks."""
    return traffic.compute_arrival_delays(_read_requests(spark, data_dir))


def request_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last day's hourly request volume per query type from earlier days, alongside the actuals."""
    output = TableFolder.scratch(spark, "forecast")
    return training.forecast_volume(
        _read_requests(spark, data_dir), LAST_DAY, output
    ).drop("baseline")
