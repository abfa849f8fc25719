"""Batch and streaming readers for the Parquet tables in a data folder, using explicit schemas."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline
from pyspark.sql.types import StructType

from zonemeter.functions.json_values import array_literal

SCHEMAS = {
    "zones": (
        "zone_id string, zone_name string, lat_min double, lat_max double, lon_min double, lon_max double"
    ),
    "buildings": (
        "building_id bigint, latitude double, longitude double, area_in_meters double, confidence double, "
        "tile string"
    ),
    "building_lines": "line_id bigint, file_name string, line_text string",
    "zone_requests": (
        "request_id bigint, ts timestamp, arrived_at timestamp, query_type string, zone_a string, "
        "zone_b string, confidence_min double, bins int"
    ),
    "stored_results": "cache_key string, payload string, computed_at timestamp",
    "metric_messages": "message_id bigint, received_at timestamp, body string",
    "event_log": (
        "line_id bigint, file_name string, ts_text string, evento string, cache_key string, t_res string"
    ),
    "log_downloads": (
        "line_id bigint, file_name string, downloaded_at timestamp, ts_text string, evento string, "
        "cache_key string, t_res string"
    ),
    "experiment_plan": (
        "plan_id bigint, traffic string, eviction_policy string, memory_limit string, planned_requests int"
    ),
}

# The service's five default Santiago zones: id, name, latitude and longitude bounds.
SANTIAGO_ZONES = (
    ("Z1", "Providencia", -33.445, -33.420, -70.640, -70.600),
    ("Z2", "Las Condes", -33.420, -33.390, -70.600, -70.550),
    ("Z3", "Maipú", -33.530, -33.490, -70.790, -70.740),
    ("Z4", "Santiago Centro", -33.460, -33.430, -70.670, -70.630),
    ("Z5", "Pudahuel", -33.470, -33.430, -70.810, -70.760),
)


def read_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a Parquet file or folder using the schema declared for ``table``."""
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, table), table)


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def stream_parquet(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder, oldest first."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    # Use a glob: a streaming source needs a folder or a pattern, but a table may be a single file.
    return stream_parquet(spark, f"{data_dir}/{{{table}.parquet}}", table)


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame from numeric and string literals in the query plan, avoiding Python workers."""
    row_type = StructType.fromDDL(schema)
    values = [dict(zip(row_type.names, row, strict=True)) for row in rows]
    return spark.range(1, numPartitions=1).select(
        inline(array_literal(values, f"array<{row_type.simpleString()}>"))
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can prune joins and unions with it."""
    return literal_table(spark, [], schema).limit(0)


def default_santiago_zones(spark: SparkSession) -> DataFrame:
    """Return the built-in zone table, used when no custom zones are provided."""
    return literal_table(spark, SANTIAGO_ZONES, SCHEMAS["zones"])
