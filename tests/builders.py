"""Builders for small test DataFrames. Timestamps are specified as offsets in seconds from ``START``."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zonemeter.sources.tables import SCHEMAS

START = datetime(2025, 3, 3, tzinfo=UTC)
NAN = float("nan")
RUN = "zipf_lru_10mb"


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def build_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is either a table name in ``SCHEMAS`` or a DDL string."""
    return spark.createDataFrame(build_arrow_table(schema, rows))


def build_zones_df(spark: SparkSession, **bounds: tuple) -> DataFrame:
    return table(
        spark,
        "zones",
        [(zone_id, f"Zone {zone_id}", *bbox) for zone_id, bbox in bounds.items()],
    )


def build_buildings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a buildings DataFrame from (latitude, longitude, area, confidence) rows, with IDs starting at 1."""
    return table(
        spark,
        "buildings",
        [(building_id, *row, "t1") for building_id, row in enumerate(rows, 1)],
    )


def make_request(
    request_id,
    seconds=0,
    query_type="q1",
    zone_a="A",
    zone_b=None,
    confidence_min=None,
    bins=None,
) -> tuple:
    return (
        request_id,
        at(seconds),
        at(seconds),
        query_type,
        zone_a,
        zone_b,
        confidence_min,
        bins,
    )


def make_log_line(
    seconds, event_type, cache_key="k", t_res="0.001", file_name=f"{RUN}.csv"
) -> tuple:
    ts_text = None if seconds is None else at(seconds).replace(tzinfo=None).isoformat()
    return (file_name, ts_text, event_type, cache_key, t_res)


def build_event_log_df(spark: SparkSession, lines: Iterable[tuple]) -> DataFrame:
    return table(
        spark,
        "event_log",
        [(line_number, *row) for line_number, row in enumerate(lines, 1)],
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark config values. On exit they are reset to their defaults, not their prior values."""
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. Once the DataFrame has been collected, this is the final adaptive plan."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
        return df._jdf.queryExecution().executedPlan().toString()
