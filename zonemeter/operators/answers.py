"""Batch query evaluation for request tables. Each distinct query is computed once, in one pass for all query types.

A histogram's size is known before it is built. One that exceeds the row size limit is never truncated: only that
query gets the status ``too_large``. The limit is 2 GiB; lower it with the ``MAX_ANSWER_BYTES`` setting if executors
have too little memory for rows that large. Histograms stay sparse (non-empty buckets only) until the final step,
which fills in the empty buckets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    count,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from zonemeter.functions.footprints import TOTAL_COLUMNS, mean_area
from zonemeter.functions.histogram import dense_bucket_counts
from zonemeter.functions.keys import ONE_ZONE_THRESHOLD_TYPES, PARAMETER_COLUMNS
from zonemeter.functions.numeric import null_to_zero, safe_divide, rounded
from zonemeter.functions.responses import error_payload, nested_fields, response_payload
from zonemeter.functions.reuse import built_once
from zonemeter.operators.requests import (
    STATUS_OK,
    STATUS_TOO_LARGE,
    normalize_parameters,
    get_distinct_queries,
    filter_valid_requests,
    with_status,
)
from zonemeter.operators.scores import (
    AskedZones,
    ZoneScores,
    collect_standard_breakpoints,
)
from zonemeter.plans.joins import (
    BROADCAST_THRESHOLD_BYTES,
    lookup_distinct,
    estimate_row_bytes,
)
from zonemeter.plans.lineage import materialize, materialize_with_metrics

ANSWER_COLUMNS = (
    "n",
    "total_area",
    "avg_area",
    "density_a",
    "density_b",
    "winner",
    "bucket_counts",
)

MAX_ANSWER_BYTES = "spark.zonemeter.maxAnswerBytes"

# Maximum size of one bucket as a plain count, as JSON, and as a struct with its edges.
COUNT_BYTES, JSON_BYTES, STRUCT_BYTES = 8, 64, 48
_ROW_BYTES, _OTHER_COLUMNS_BYTES = 2 << 30, 1024


def _explode_query_zones(questions: DataFrame) -> DataFrame:
    """Explode each query into one row per referenced zone, with the zone's index in ``place``."""
    zones = when(col("query_type") == "q4", array("zone_a", "zone_b")).otherwise(
        array("zone_a")
    )
    threshold = col("confidence_min").alias("threshold")
    return questions.select("*", posexplode(zones).alias("place", "zone_id"), threshold)


@built_once
def _threshold_answer_columns() -> dict[str, Column]:
    """Build a query's answer columns from the first zone's totals and each zone's density."""
    is_area, is_density, is_comparison = (
        col("query_type") == name for name in ("q2", "q3", "q4")
    )
    density_a = col("density_a")
    density_b = col("density_b")
    return {
        "total_area": when(is_area, rounded(col("total_area"))),
        "avg_area": when(is_area, rounded(mean_area(*map(col, TOTAL_COLUMNS)))),
        "area_km2": when(is_density, rounded(col("area_km2"))),
        "density_a": when(is_density | is_comparison, rounded(density_a)),
        "density_b": when(is_comparison, rounded(density_b)),
        "winner": when(
            is_comparison,
            when(density_a > density_b, col("zone_a")).otherwise(col("zone_b")),
        ),
        "occupied": lit(None).cast("array<struct<bucket:long,n:long>>"),
        "n_buckets": lit(None).cast("int"),
        "status": lit(STATUS_OK),
    }


def _compute_threshold_answers(questions: DataFrame, zones: AskedZones) -> DataFrame:
    def value_for_zone(zone_index: int, value: Column) -> Column:
        return F.max(when(col("place") == zone_index, value))

    density = safe_divide(col("n"), col("area_km2"))
    return (
        zones.with_totals(_explode_query_zones(questions))
        .groupBy(*questions.columns)
        .agg(
            *(
                value_for_zone(0, col(name)).alias(name)
                for name in (*TOTAL_COLUMNS, "area_km2")
            ),
            value_for_zone(0, density).alias("density_a"),
            value_for_zone(1, density).alias("density_b"),
        )
        .withColumns(_threshold_answer_columns())
        .drop("n_areas")
    )


def _max_bins(questions: DataFrame, bucket_bytes: int) -> int:
    """Return the maximum number of bins that fit in a row, allowing one null-bitmap bit per array element."""
    max_bytes = min(
        int(questions.sparkSession.conf.get(MAX_ANSWER_BYTES, None) or _ROW_BYTES),
        _ROW_BYTES,
    )
    return (max_bytes - _OTHER_COLUMNS_BYTES) * 8 // (bucket_bytes * 8 + 1)


def _compute_histogram_answers(
    questions: DataFrame, zones: AskedZones, can_broadcast: bool, max_bins: int
) -> DataFrame:
    in_bucket = col("bucket").isNotNull()
    is_empty = ~col("has_buildings")
    within_limit = col("bins") <= max_bins
    n_buckets = when(is_empty, 0).when(within_limit, col("bins"))
    status = when(is_empty | within_limit, STATUS_OK).otherwise(STATUS_TOO_LARGE)
    return (
        zones.with_buckets(
            questions.withColumn("zone_id", col("zone_a")), can_broadcast
        )
        .groupBy(*questions.columns)
        .agg(
            null_to_zero(F.sum(when(in_bucket, col("n")))).alias("n"),
            (count("n") > 0).alias("has_buildings"),
            sort_array(
                collect_list(when(in_bucket & within_limit, struct("bucket", "n")))
            ).alias("occupied"),
        )
        .select(
            *questions.columns,
            "n",
            "occupied",
            n_buckets.alias("n_buckets"),
            status.alias("status"),
        )
    )


def _compute_sparse_answers(
    queries: DataFrame, scores: ZoneScores, bucket_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return answers for the distinct queries whose ``status`` is ok, and the rejected queries unchanged."""
    is_valid = col("status") == STATUS_OK
    is_histogram = col("query_type") == "q5"
    size_bytes = F.sum(when(is_valid, estimate_row_bytes(queries)))
    any_histogram = bool_or(is_valid & is_histogram)
    queries, metrics = materialize_with_metrics(
        queries,
        any_histogram=any_histogram,
        size=size_bytes,
        limits=collect_standard_breakpoints(),
    )
    valid_queries = queries.filter(is_valid).drop("status")
    can_broadcast = (metrics["size"] or 0) <= BROADCAST_THRESHOLD_BYTES
    zones = scores.about(
        _explode_query_zones(valid_queries),
        can_broadcast,
        are_questions=True,
        limits=metrics["limits"],
    )
    answers = _compute_threshold_answers(valid_queries.filter(~is_histogram), zones)
    if metrics["any_histogram"]:
        max_bins = _max_bins(valid_queries, bucket_bytes)
        histograms = _compute_histogram_answers(
            valid_queries.filter(is_histogram), zones, can_broadcast, max_bins
        )
        answers = answers.unionByName(histograms, allowMissingColumns=True)
    return answers, queries.filter(~is_valid)


def _with_bucket_counts(answers: DataFrame) -> DataFrame:
    n_buckets = col("n_buckets")
    counts = when(
        n_buckets.isNotNull(), dense_bucket_counts(col("occupied"), n_buckets)
    )
    return answers.withColumn("bucket_counts", counts).drop("occupied", "n_buckets")


def answer_queries(
    questions: DataFrame, scores: ZoneScores, bucket_bytes: int = COUNT_BYTES
) -> DataFrame:
    """Add ``status``, ``ANSWER_COLUMNS`` and ``area_km2`` to the output of ``get_distinct_queries``.

    Columns that do not apply to a query type are null. ``n`` is set for every type: the number of buildings in the
    first zone that meet the threshold or fall in a bucket. Comparisons use unrounded densities, and ties go to the
    second zone. A histogram's cost scales with its non-empty buckets; empty buckets are filled in last. Its counts
    are null if it exceeds the size limit at ``bucket_bytes``, the size per bucket that the caller will need.
    """
    answers, _ = _compute_sparse_answers(
        questions.withColumn("status", lit(STATUS_OK)), scores, bucket_bytes
    )
    return _with_bucket_counts(answers)


def build_query_responses(
    questions: DataFrame, scores: ZoneScores, bucket_bytes: int = JSON_BYTES
) -> DataFrame:
    """Run ``answer_queries`` and add a JSON ``payload``, which is an error body if the answer is too large."""
    payload = when(col("status") == STATUS_OK, response_payload()).otherwise(
        error_payload(col("status"))
    )
    return answer_queries(questions, scores, bucket_bytes).withColumn(
        "payload", payload
    )


def _distinct_valid_queries(requests: DataFrame, scores: ZoneScores) -> DataFrame:
    return get_distinct_queries(filter_valid_requests(requests, scores.zones))


def _query_join_key() -> Column:
    """Build a struct join key from ``PARAMETER_COLUMNS``. The threshold is a string, with -0.0 normalized to 0.0."""
    threshold = (col("confidence_min") + 0.0).cast("string").alias("confidence_min")
    return struct(
        *(threshold if name == "confidence_min" else name for name in PARAMETER_COLUMNS)
    ).alias("question")


def answer_requests(requests: DataFrame, scores: ZoneScores) -> DataFrame:
    """Return one row per request with its ``status`` and, if it is valid, the results for its query type.

    A ``too_large`` request is valid but has no results. Only distinct queries are validated and materialized,
    so the requests themselves go through a single join, whose shuffle also deduplicates redelivered requests.
    """
    normalized = normalize_parameters(requests)
    join_key = _query_join_key()
    query_counts = materialize(normalized.groupBy(*PARAMETER_COLUMNS).count())
    queries = with_status(query_counts.drop("count"), scores.zones)
    answers, rejected = _compute_sparse_answers(queries, scores, COUNT_BYTES)
    answers = answers.withColumn(
        "n", when(col("query_type").isin(*ONE_ZONE_THRESHOLD_TYPES), col("n"))
    )
    query_results = (
        answers.unionByName(rejected, allowMissingColumns=True)
        .select("*", join_key)
        .drop(*PARAMETER_COLUMNS)
    )
    key_counts = query_counts.select(join_key, "count")
    request_results = lookup_distinct(
        normalized.select("request_id", join_key), query_results, "question", key_counts
    )
    is_valid = col("status").isin(STATUS_OK, STATUS_TOO_LARGE)
    return _with_bucket_counts(request_results).select(
        "request_id", "status", is_valid.alias("is_valid"), *ANSWER_COLUMNS
    )


def compare_densities(requests: DataFrame, scores: ZoneScores) -> DataFrame:
    """Return both densities and the winner for each distinct ordered zone pair and threshold in comparison requests."""
    answers = answer_queries(
        _distinct_valid_queries(requests.filter(col("query_type") == "q4"), scores),
        scores,
    )
    return answers.select(
        "zone_a", "zone_b", "confidence_min", "density_a", "density_b", "winner"
    )


def encode_responses(requests: DataFrame, scores: ZoneScores) -> DataFrame:
    """Encode the response to each distinct valid query as typed nested fields and as a full JSON payload.

    If a response is too large to store in both forms, its typed fields are null and its payload is an error body.
    """
    nested_columns = [value.alias(name) for name, value in nested_fields().items()]
    responses = build_query_responses(
        _distinct_valid_queries(requests, scores), scores, JSON_BYTES + STRUCT_BYTES
    )
    return responses.select("cache_key", *nested_columns, "payload")
