"""Inspect the result store, whose rows hold a ``cache_key``, a JSON ``payload`` and a ``computed_at`` timestamp."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count_if,
    from_json,
    inline,
    lit,
    octet_length,
    struct,
    when,
)

from zonemeter import defaults
from zonemeter.functions.geo import BOUNDS_COLUMNS, Box
from zonemeter.functions.histogram import NEXT_FLOAT_ABOVE_ONE
from zonemeter.functions.json_values import (
    as_number,
    as_string,
    as_integer,
    extract_json_object,
    parse_json_document,
)
from zonemeter.functions.keys import (
    ONE_ZONE_THRESHOLD_TYPES,
    parse_key_parameters,
    key_query_type,
)
from zonemeter.functions.responses import COUNT_FIELDS
from zonemeter.functions.times import to_epoch_micros, seconds_to_micros, timestamp_at
from zonemeter.operators.scores import ZoneScores
from zonemeter.plans.joins import lookup
from zonemeter.plans.lineage import with_columns_evaluated_once, materialize

_NUMBER_FIELDS = ("avg_area", "total_area", "densidad_por_km2", "area_km2")
_SCALAR_FIELDS = (
    "error",
    "consulta",
    "zona",
    "confidence_min",
    "winner",
    *_NUMBER_FIELDS,
    *COUNT_FIELDS.values(),
)
_NESTED_FIELDS = {
    "zone_a": "struct<id:variant,densidad:variant>",
    "zone_b": "struct<id:variant,densidad:variant>",
    "distribucion": "array<variant>",
}
_HISTOGRAM_SCHEMA = (
    "distribucion array<struct<bucket:int,min:double,max:double,count:bigint>>"
)


def is_live(as_of: datetime, ttl_seconds: float = defaults.TTL_SECONDS) -> Column:
    """Return whether a stored result can still be served. A result whose age equals the TTL has expired."""
    return col("computed_at") > timestamp_at(
        to_epoch_micros(as_of) - seconds_to_micros(ttl_seconds)
    )


def entry_bytes() -> Column:
    return octet_length("cache_key") + octet_length("payload")


def with_key_parts(df: DataFrame) -> DataFrame:
    """Parse ``cache_key`` into ``query_type``, zone and threshold columns, all null if the key is malformed."""
    with_query_type = with_columns_evaluated_once(df, query_type=key_query_type())
    return with_query_type.withColumns(
        parse_key_parameters(col("cache_key"), col("query_type"))
    )


def _with_parsed_response(stored: DataFrame, fields: dict[str, str]) -> DataFrame:
    payload = col("payload")
    parsed = stored.withColumn(
        "response", parse_json_document(stored.sparkSession, payload)
    )
    return with_columns_evaluated_once(
        parsed, response=extract_json_object(col("response"), payload, fields)
    )


def _decode_comparison_side(side: Column) -> Column:
    decoded = struct(
        as_string(side["id"]).alias("id"), as_number(side["densidad"]).alias("densidad")
    )
    return when(side.isNotNull(), decoded)


def _decode_buckets(response: Column) -> Column:
    # ``from_json`` is strict enough for numbers, and much faster on long arrays than validating each value.
    decoded = from_json(
        "payload", _HISTOGRAM_SCHEMA, {"allowNonNumericNumbers": "false"}
    )["distribucion"]
    return when(response["distribucion"].isNotNull(), decoded)


def decode_results(stored: DataFrame) -> DataFrame:
    """Decode stored responses into typed columns. Fields that are missing or have the wrong JSON type are null.

    ``status`` is ``unreadable`` for malformed JSON, ``error`` for an error payload, ``misfiled`` if the key
    is malformed or its query type does not match the response, and otherwise ``ok``.
    """
    response = col("response")
    is_error = response["error"].try_cast("string").isNotNull()
    status = (
        when(response.isNull(), "unreadable")
        .when(is_error, "error")
        .when(as_string(response["consulta"]) == key_query_type(), "ok")
        .otherwise("misfiled")
    )
    return (
        _with_parsed_response(
            stored, dict.fromkeys(_SCALAR_FIELDS, "variant") | _NESTED_FIELDS
        )
        .withColumns({"status": status, "response": when(~is_error, response)})
        .select(
            "cache_key",
            "status",
            *(as_string(response[name]).alias(name) for name in ("consulta", "zona")),
            as_number(response["confidence_min"]).alias("confidence_min"),
            coalesce(
                *(as_integer(response[name]) for name in COUNT_FIELDS.values())
            ).alias("n"),
            *(as_number(response[name]).alias(name) for name in _NUMBER_FIELDS),
            *(
                _decode_comparison_side(response[name]).alias(name)
                for name in ("zone_a", "zone_b")
            ),
            as_string(response["winner"]).alias("winner"),
            _decode_buckets(response).alias("distribucion"),
        )
    )


def audit_results(stored: DataFrame, scores: ZoneScores) -> DataFrame:
    """Check the building count in each stored count, area and density response against the current data."""
    auditable = with_key_parts(stored).filter(
        col("query_type").isin(*ONE_ZONE_THRESHOLD_TYPES)
    )
    count_field = coalesce(
        *(
            when(col("query_type") == name, col("response")[field])
            for name, field in COUNT_FIELDS.items()
        )
    )
    probes = _with_parsed_response(
        auditable, dict.fromkeys(COUNT_FIELDS.values(), "variant")
    ).select(
        "cache_key",
        as_integer(count_field).alias("stored_n"),
        col("zone_a").alias("zone_id"),
        col("confidence_min").alias("threshold"),
    )
    stored_n = col("stored_n")
    audit_status = (
        when(stored_n.isNull(), "unreadable")
        .when(stored_n == col("n"), "current")
        .otherwise("outdated")
    )
    return scores.with_totals(materialize(probes)).select(
        "cache_key",
        "stored_n",
        col("n").alias("current_n"),
        audit_status.alias("verdict"),
    )


def _intersect_zones(
    pairs: DataFrame, zones: DataFrame, intersection_id: Column
) -> DataFrame:
    """Return the intersection of each overlapping ``zone_a`` and ``zone_b`` as a zone with the given ID."""
    valid_zones = zones.filter(Box.of().is_proper)
    for side in ("zone_a", "zone_b"):
        pairs = lookup(
            pairs,
            valid_zones.select(
                col("zone_id").alias(side), *Box.of().columns(f"{side}_")
            ),
            [side],
        )
    intersection = Box.of("zone_a_").common(Box.of("zone_b_"))
    return pairs.filter(intersection.is_proper).select(
        intersection_id.alias("zone_id"), *intersection.columns()
    )


def find_affected_results(
    stored: DataFrame, new_buildings: DataFrame, zones: DataFrame
) -> DataFrame:
    """Return the stored keys invalidated by new buildings, with the number of buildings affecting each.

    That number is a signed sum of zone totals: a comparison adds both zones and subtracts their
    intersection, and a histogram counts scores of at least 0 and subtracts those above 1.
    """
    keys = materialize(
        with_key_parts(stored.select("cache_key")).filter(col("query_type").isNotNull())
    )
    is_comparison = col("query_type") == "q4"
    # Zone IDs in cache keys cannot contain a colon, so these intersection IDs cannot collide with them.
    intersection_id = concat_ws(":", "zone_a", "zone_b")
    regions = materialize(
        zones.filter(~col("zone_id").contains(":"))
        .select("zone_id", *BOUNDS_COLUMNS)
        .unionByName(
            _intersect_zones(
                keys.filter(is_comparison).select("zone_a", "zone_b").distinct(),
                zones,
                intersection_id,
            )
        )
    )

    def make_term(sign: int, zone: Column, threshold: Column | float) -> Column:
        return struct(
            lit(sign).alias("sign"),
            zone.alias("zone_id"),
            lit(threshold).alias("threshold"),
        )

    zone_a = col("zone_a")
    zone_b = col("zone_b")
    threshold = col("confidence_min")
    terms = (
        when(
            is_comparison,
            array(
                make_term(1, zone_a, threshold),
                make_term(1, zone_b, threshold),
                make_term(-1, intersection_id, threshold),
            ),
        )
        .when(
            col("query_type") == "q5",
            array(
                make_term(1, zone_a, 0.0), make_term(-1, zone_a, NEXT_FLOAT_ABOVE_ONE)
            ),
        )
        .otherwise(array(make_term(1, zone_a, threshold)))
    )
    return (
        ZoneScores.of_buildings(new_buildings, regions)
        .with_totals(keys.select("cache_key", inline(terms)))
        .groupBy("cache_key")
        .agg(F.sum(col("sign") * col("n")).alias("n_new"))
        .filter(col("n_new") > 0)
    )


def build_expiry_report(
    stored: DataFrame, as_of: datetime, ttl_seconds: float = defaults.TTL_SECONDS
) -> DataFrame:
    """Count live and expired entries and their UTF-8 bytes per query type. Malformed keys count as ``other``."""
    live = is_live(as_of, ttl_seconds)
    size = entry_bytes()
    return stored.groupBy(
        coalesce(key_query_type(), lit("other")).alias("query_type")
    ).agg(
        count_if(live).alias("n_live"),
        count_if(~live).alias("n_expired"),
        F.sum(when(live, size).otherwise(0)).alias("live_bytes"),
        F.sum(when(live, 0).otherwise(size)).alias("expired_bytes"),
    )
