"""Apply defaults to client requests, validate them and deduplicate them into distinct queries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    when,
)

from zonemeter import defaults
from zonemeter.functions.keys import PARAMETER_COLUMNS, QUERY_TYPES, cache_key
from zonemeter.functions.reuse import built_once
from zonemeter.plans.joins import lookup

STATUS_OK = "ok"
# Status of a valid request whose result is too large to fit in a row.
STATUS_TOO_LARGE = "too_large"

# Maximum number of unknown zone ids to inline in the query plan. Above this, requests are joined to the zones instead.
NAMED_ZONES = 10_000
_ZONE_COLUMNS = ("zone_a", "zone_b")


def _with_defaults(requests: DataFrame) -> DataFrame:
    return requests.withColumns(
        {
            "confidence_min": coalesce("confidence_min", lit(defaults.CONFIDENCE_MIN)),
            "bins": coalesce("bins", lit(defaults.BINS)),
        }
    )


def with_cache_key(requests: DataFrame) -> DataFrame:
    """Fill missing parameters with their defaults and add ``cache_key``."""
    return _with_defaults(requests).withColumn("cache_key", cache_key())


@built_once
def _validation_status() -> Column:
    query_type = col("query_type")
    return (
        when(col("zone_a_known").isNull(), "bad_zone")
        .when(~query_type.isin(*QUERY_TYPES), "bad_query")
        .when((query_type == "q4") & col("zone_b").isNull(), "missing_zone_b")
        .when((query_type == "q4") & col("zone_b_known").isNull(), "bad_zone")
        .when((query_type == "q5") & (col("bins") < 1), "bad_bins")
        .otherwise(STATUS_OK)
    )


def _collect_unknown_zone_ids(
    requests: DataFrame, zones: DataFrame
) -> list[bytes] | None:
    """Collect requested ids missing from ``zones``, or return None if there are too many or a requested zone is duplicated.

    Ids are collected as bytes because strings that are not valid UTF-8 would be altered in transfer to the driver.
    """
    requested_ids = requests.select(
        explode(array(*_ZONE_COLUMNS)).alias("zone_id"), lit(False).alias("is_zone")
    ).dropna()
    mismatches = (
        requested_ids.union(zones.select("zone_id", lit(True)))
        .groupBy("zone_id")
        .agg(
            bool_or(~col("is_zone")).alias("is_named"),
            count_if("is_zone").alias("listed"),
        )
        .filter(col("is_named") & (col("listed") != 1))
        .select(col("zone_id").cast("binary"), "listed")
        .take(NAMED_ZONES + 1)
    )
    return (
        None
        if len(mismatches) > NAMED_ZONES or any(row.listed for row in mismatches)
        else [row.zone_id for row in mismatches]
    )


def with_status(requests: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``status``: ``ok``, or the request's first validation error. Strings must match exactly.

    The requested zone ids are checked first in a separate pass. This avoids shuffling the requests, unless too many
    ids are unknown or a requested zone is duplicated.
    """
    flagged = requests
    unknown_ids = _collect_unknown_zone_ids(requests, zones)
    for zone_col in _ZONE_COLUMNS:
        if unknown_ids is None:
            flagged = lookup(
                flagged,
                zones.selectExpr(f"zone_id AS {zone_col}", f"true AS {zone_col}_known"),
                [zone_col],
                "left",
            )
        else:
            is_known = col(zone_col).isNotNull() & ~col(zone_col).cast("binary").isin(
                unknown_ids
            )
            flagged = flagged.withColumn(f"{zone_col}_known", when(is_known, True))
    return flagged.select(*requests.columns, _validation_status().alias("status"))


def filter_valid_requests(requests: DataFrame, zones: DataFrame) -> DataFrame:
    return (
        with_status(requests, zones).filter(col("status") == STATUS_OK).drop("status")
    )


def validate_requests(requests: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the ``status`` of each request, deduplicating redeliveries."""
    return with_status(requests, zones).select("request_id", "status").distinct()


def get_request_keys(requests: DataFrame) -> DataFrame:
    """Return the ``cache_key`` of each request, valid or not, deduplicating redeliveries."""
    return with_cache_key(requests).select("request_id", "cache_key").distinct()


def normalize_parameters(requests: DataFrame) -> DataFrame:
    """Fill missing ``PARAMETER_COLUMNS`` values with their defaults and null out those the query type ignores."""
    query_type = col("query_type")
    usage_conditions = {
        "zone_b": query_type == "q4",
        "confidence_min": query_type != "q5",
        "bins": query_type == "q5",
    }
    return _with_defaults(requests).withColumns(
        {name: when(is_used, col(name)) for name, is_used in usage_conditions.items()}
    )


def get_distinct_queries(requests: DataFrame) -> DataFrame:
    """Deduplicate valid requests to one row per ``cache_key``, with unused ``PARAMETER_COLUMNS`` set to null."""
    return (
        normalize_parameters(requests)
        .select(cache_key().alias("cache_key"), *PARAMETER_COLUMNS)
        .distinct()
    )
