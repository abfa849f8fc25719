"""Readers for building footprint deliveries: CSV files, usually gzipped, each with its own header.

Each building row has ``file_name`` and the four ``NUMERIC_COLUMNS``. Values that are not finite decimal numbers
become null; ranges are not validated. Files whose header is missing any of the numeric columns are rejected.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from zonemeter.functions.outlines import Ring, parse_ring_coordinates
from zonemeter.functions.text import finite_number
from zonemeter.plans.lineage import with_columns_evaluated_once
from zonemeter.sources import files
from zonemeter.sources.delimited import (
    ParsedFiles,
    HeaderSpec,
    read_delimited_files,
    parse_delimited_lines,
)

NUMERIC_COLUMNS = ("latitude", "longitude", "area_in_meters", "confidence")

_OUTLINE_HEADER = HeaderSpec(("geometry", "confidence"))


def _cast_building_columns(parsed: ParsedFiles) -> ParsedFiles:
    buildings = with_columns_evaluated_once(
        parsed.rows, **{name: finite_number(col(name)) for name in NUMERIC_COLUMNS}
    )
    return ParsedFiles(buildings, parsed.set_aside)


def parse_delivery(lines: DataFrame) -> ParsedFiles:
    """Parse buildings from a table of decompressed delivery file lines."""
    return _cast_building_columns(
        parse_delimited_lines(lines, HeaderSpec(NUMERIC_COLUMNS))
    )


def _read_delivery_files(
    spark: SparkSession, path: str, header_spec: HeaderSpec
) -> ParsedFiles:
    if not (
        files.is_file(spark, path)
        or files.glob_paths(spark, path, files.VISIBLE_FILES_GLOB)
    ):
        raise FileNotFoundError(f"no building files at {path}")
    return read_delimited_files(spark, path, header_spec)


def read_delivery(spark: SparkSession, path: str) -> ParsedFiles:
    """Read buildings from a folder or a single file. Raise ``FileNotFoundError`` if there are no input files."""
    return _cast_building_columns(
        _read_delivery_files(spark, path, HeaderSpec(NUMERIC_COLUMNS))
    )


def _outlined(parsed: ParsedFiles) -> ParsedFiles:
    confidence = finite_number(col("confidence"))
    ring = Ring.of()
    outlines = parsed.rows.withColumns(
        {"confidence": confidence, **parse_ring_coordinates(col("geometry"))}
    ).drop("geometry")
    return ParsedFiles(
        outlines.select(
            "*", *ring.box.columns(), ring.is_readable.alias("is_readable")
        ),
        parsed.set_aside,
    )


def parse_outlines(lines: DataFrame) -> ParsedFiles:
    """Parse decompressed lines into ``file_name``, ``confidence``, a ``Ring``, its bounding box and ``is_readable``.

    Only the ``geometry`` and ``confidence`` columns are required.
    """
    return _outlined(parse_delimited_lines(lines, _OUTLINE_HEADER))


def read_outlines(spark: SparkSession, path: str) -> ParsedFiles:
    """Read a folder or file as in ``parse_outlines``. Raise ``FileNotFoundError`` if there are no input files."""
    return _outlined(_read_delivery_files(spark, path, _OUTLINE_HEADER))
