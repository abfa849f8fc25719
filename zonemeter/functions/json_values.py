"""Strict JSON parsing with VARIANT values, since ``from_json`` coerces types and accepts malformed syntax."""

import json
from collections.abc import Mapping

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    concat,
    from_json,
    lit,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)


def array_literal(values: list, data_type: str) -> Column:
    """Build an array literal. Unlike ``lit``, this supports nested values and sends them to the JVM in one call."""
    return from_json(lit(json.dumps(values)), data_type)


def parse_json_document(spark: SparkSession, text: Column) -> Column:
    """Parse JSON text into a VARIANT for ``extract_json_object``.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the text is wrapped
    in an array with its own hash as a sentinel, which is the second element only if there is no trailing content.

    Duplicate keys resolve to the last value. Spark only supports this through a session config, which is set
    here, so ``spark`` must be the session of the DataFrame being parsed.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel = xxhash64(text).cast("string")
    return try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))


def extract_json_object(
    document: Column, text: Column, fields: Mapping[str, str]
) -> Column:
    """Return a struct with the given field names and types if the text is exactly one JSON object, else null."""
    is_complete = try_variant_get(document, "$[1]", "bigint") == xxhash64(text)
    fields_ddl = ",".join(f"{name}:{data_type}" for name, data_type in fields.items())
    return when(is_complete, try_variant_get(document, "$[0]", f"struct<{fields_ddl}>"))


def as_string(value: Column) -> Column:
    """Return a JSON string, or null for other types. Every type casts to string, but only strings cast to binary."""
    return value.try_cast("binary").cast("string")


def as_integer(value: Column) -> Column:
    """Return a JSON number with no decimal point or exponent as a bigint, or null for anything else."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_number(value: Column) -> Column:
    """Return any JSON number as a double, or null for other types."""
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )
