"""JSON response payloads sent to clients. The Spanish field names are part of the wire format."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, size, struct, to_json, when

from zonemeter.functions.histogram import label_buckets
from zonemeter.functions.reuse import built_once

# Client-facing error message for each failure status.
ERROR_MESSAGES = {
    "bad_zone": "Zona no válida",
    "bad_query": "Consulta no válida",
    "missing_zone_b": "zona_b es requerida para q4",
    "bad_bins": "bins debe ser positivo",
    "too_large": "La respuesta es demasiado grande",
}

# The response field that holds the building count, by query type.
COUNT_FIELDS = {"q1": "resultado", "q2": "n", "q3": "n_edificios"}


def _to_json_object(**fields: Column) -> Column:
    return to_json(
        struct(*(value.alias(name) for name, value in fields.items())),
        {"ignoreNullFields": "false"},
    )


def nested_fields() -> dict[str, Column]:
    """Build the nested fields of comparison and histogram responses from the answer columns."""

    def build_zone_struct(suffix: str) -> Column:
        zone_struct = struct(
            col(f"zone_{suffix}").alias("id"),
            col(f"density_{suffix}").alias("densidad"),
        )
        return when(col("query_type") == "q4", zone_struct)

    return {
        "zone_a": build_zone_struct("a"),
        "zone_b": build_zone_struct("b"),
        "winner": col("winner"),
        "distribucion": label_buckets(col("bucket_counts")),
    }


@built_once
def response_payload() -> Column:
    """Serialize an answer to JSON. Empty area and histogram responses omit their query parameter."""
    query_type, n = col("query_type"), col("n")
    base_fields = {"zona": col("zone_a"), "consulta": query_type}
    threshold = {"confidence_min": col("confidence_min")}
    areas = {"avg_area": col("avg_area"), "total_area": col("total_area"), "n": n}
    density = {
        "densidad_por_km2": col("density_a"),
        "area_km2": col("area_km2"),
        "n_edificios": n,
    }
    comparison = nested_fields()
    buckets = comparison.pop("distribucion")
    return (
        when(
            query_type == "q1", _to_json_object(**base_fields, **threshold, resultado=n)
        )
        .when((query_type == "q2") & (n == 0), _to_json_object(**base_fields, **areas))
        .when(query_type == "q2", _to_json_object(**base_fields, **threshold, **areas))
        .when(
            query_type == "q3", _to_json_object(**base_fields, **threshold, **density)
        )
        .when(
            query_type == "q4",
            _to_json_object(consulta=query_type, **threshold, **comparison),
        )
        .when(
            size("bucket_counts") == 0,
            _to_json_object(**base_fields, distribucion=buckets),
        )
        .otherwise(
            _to_json_object(**base_fields, bins=col("bins"), distribucion=buckets)
        )
    )


def error_payload(status: Column) -> Column:
    """Build the JSON error body for a failed request."""
    return _to_json_object(
        error=coalesce(
            *(
                when(status == reason, message)
                for reason, message in ERROR_MESSAGES.items()
            )
        )
    )
