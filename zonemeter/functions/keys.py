"""Build canonical cache keys from request parameters, and parse keys back into parameters."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    split,
    substring_index,
    when,
)

from zonemeter.functions.reuse import built_once
from zonemeter.functions.text import shortest_decimal

PARAMETER_COLUMNS = ("query_type", "zone_a", "zone_b", "confidence_min", "bins")

# Cache key prefix for each query type.
KEY_PREFIXES = {
    "q1": "count",
    "q2": "area",
    "q3": "density",
    "q4": "compare:density",
    "q5": "confidence_dist",
}
QUERY_TYPES = tuple(KEY_PREFIXES)
ONE_ZONE_THRESHOLD_TYPES = ("q1", "q2", "q3")

_ZONE_PATTERN = r":[^:]++"
_THRESHOLD_PATTERN = r":conf=-?[0-9]++\.[0-9]++"
_KEY_SUFFIX_PATTERNS = {
    **dict.fromkeys(ONE_ZONE_THRESHOLD_TYPES, _ZONE_PATTERN + _THRESHOLD_PATTERN),
    "q4": _ZONE_PATTERN + _ZONE_PATTERN + _THRESHOLD_PATTERN,
    "q5": _ZONE_PATTERN + r":bins=-?[0-9]++",
}


@built_once
def cache_key() -> Column:
    """Build a request's cache key, omitting any ``PARAMETER_COLUMNS`` that its query type ignores.

    Unknown query types, and comparisons without a second zone, use the query type as their prefix.
    """
    query_type, zone_a, zone_b, confidence_min, bins = map(col, PARAMETER_COLUMNS)
    threshold = concat(lit("conf="), shortest_decimal(confidence_min))
    is_comparison = (query_type == "q4") & zone_b.isNotNull()
    prefix = when(is_comparison, KEY_PREFIXES["q4"])
    for name in (*ONE_ZONE_THRESHOLD_TYPES, "q5"):
        prefix = prefix.when(query_type == name, KEY_PREFIXES[name])
    parameter = when(
        query_type == "q5", concat(lit("bins="), bins.cast("string"))
    ).otherwise(threshold)
    return concat_ws(
        ":",
        prefix.otherwise(query_type),
        zone_a,
        when(is_comparison, zone_b),
        parameter,
    )


@built_once
def key_query_type() -> Column:
    """Return the query type (``q1`` to ``q5``) of the ``cache_key`` column, or null if the key is malformed."""
    key = col("cache_key")
    matches = [
        when(
            key.startswith(prefix)
            & key.rlike(rf"\A{prefix}{_KEY_SUFFIX_PATTERNS[name]}\z"),
            name,
        )
        for name, prefix in KEY_PREFIXES.items()
    ]
    return coalesce(*matches)


def parse_key_parameters(key: Column, query_type: Column) -> dict[str, Column]:
    """Parse ``zone_a``, ``zone_b`` and ``confidence_min`` from a cache key, given its ``key_query_type``."""
    segments = split(key, ":")
    is_comparison = query_type == "q4"
    return {
        "zone_a": when(is_comparison, get(segments, 2)).when(
            ~is_comparison, get(segments, 1)
        ),
        "zone_b": when(is_comparison, get(segments, 3)),
        "confidence_min": when(
            query_type != "q5", substring_index(key, "=", -1).try_cast("double")
        ),
    }
