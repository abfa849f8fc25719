"""CSV readers that resolve columns by name from each file's header.

Spark's CSV reader applies one schema to all files by position, so it silently misreads files with a
different column order. This module reads files as raw lines, builds a small lookup table of headers,
and extracts fields using each file's column positions. Multiline records are not supported. A quoted
field may contain commas, and an unclosed quote extends to the end of the line.
"""

import io
import operator
import re
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    col,
    concat,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    substr,
    substring_index,
    transform,
    unix_millis,
    url_decode,
    when,
)

from zonemeter.functions.text import strip
from zonemeter.plans.joins import broadcast_if_small
from zonemeter.plans.lineage import with_columns_evaluated_once, materialize
from zonemeter.sources import files

FILE_PARTITION_PREFIX = "file_name="

_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf',((?:"{_QUOTED_TEXT_PATTERN}"?)?[^,]*+)'
# These options make the CSV reader skip each file's header and return the remaining lines unparsed.
_RAW_LINE_OPTIONS = {"header": True, "sep": "\r", "quote": "", "escape": ""}
# Extensions of files that use Hadoop-specific compression formats.
_HADOOP_CODEC_EXTENSIONS = (".deflate", ".lz4", ".snappy", ".zstd")

# Predicate on ``file_name`` and path that selects which files to read.
FileFilter = Callable[[Column, Column], Column]

# Pickle the header reader by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class HeaderSpec:
    """The ``columns`` to read, which of them are optional, and whether header names may have surrounding whitespace."""

    columns: Sequence[str]
    optional: Sequence[str] = ()
    padded: bool = False


@dataclass(frozen=True)
class ParsedFiles:
    """Parsed ``rows`` from valid files, and the rejected files (``set_aside``) with their ``missing_columns``.

    Each non-blank line after a header produces a row with ``file_name`` and the requested columns.
    Empty or missing fields are null; extra fields are ignored.
    """

    rows: DataFrame
    set_aside: DataFrame


def _split_raw_fields(line: Column) -> Column:
    return regexp_extract_all(concat(lit(","), line), lit(_FIELD_PATTERN))


def _unquote(field: Column) -> Column:
    unquoted = regexp_replace(field, rf'\A"({_QUOTED_TEXT_PATTERN})"?', "$1")
    return when(
        field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
    ).otherwise(field)


def _extract_headers(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``header_id`` and ``header`` per ``path``. The header is empty if it contains no requested column name."""
    line_text = col("line_text")
    # Blanking non-candidate lines lets a hash aggregate collapse them; a min over strings would require a sort.
    candidate = when(
        reduce(operator.or_, (line_text.contains(name) for name in columns)), line_text
    ).otherwise("")
    return (
        lines.groupBy("path", candidate.alias("header"))
        .agg(F.min("line_id").alias("line_id"))
        .groupBy("path")
        .agg(
            F.min("line_id").alias("header_id"),
            min_by("header", "line_id").alias("header"),
        )
    )


def _parse_with_headers(
    lines: DataFrame, header_lines: DataFrame, header_spec: HeaderSpec
) -> ParsedFiles:
    header_names = transform(_split_raw_fields(col("header")), _unquote)
    if header_spec.padded:
        header_names = transform(header_names, strip)
    required_columns = [
        name for name in header_spec.columns if name not in header_spec.optional
    ]
    headers = materialize(
        header_lines.select(
            "path",
            "file_name",
            "header_id",
            array(
                *(
                    array_position(header_names, name).cast("int") - 1
                    for name in header_spec.columns
                )
            ).alias("positions"),
            array_except(lit(required_columns), header_names).alias("missing_columns"),
        )
    )
    is_valid = size("missing_columns") == 0
    records = lines.join(broadcast_if_small(headers.filter(is_valid)), "path").filter(
        ~col("line_id").eqNullSafe(col("header_id")) & (strip(col("line_text")) != "")
    )
    value_columns = [
        nullif(_unquote(get("fields", col("positions")[index])), lit("")).alias(name)
        for index, name in enumerate(header_spec.columns)
    ]
    return ParsedFiles(
        rows=with_columns_evaluated_once(
            records, fields=_split_raw_fields(col("line_text"))
        ).select("file_name", *value_columns),
        set_aside=headers.filter(~is_valid)
        .select("file_name", "missing_columns")
        .distinct(),
    )


def parse_delimited_lines(lines: DataFrame, header_spec: HeaderSpec) -> ParsedFiles:
    """Parse a table of ``line_id``, ``file_name`` and ``line_text``. Each file's header is its line with the lowest ID."""
    lines = lines.withColumnRenamed("file_name", "path")
    return _parse_with_headers(
        lines,
        _extract_headers(lines, header_spec.columns).withColumn(
            "file_name", col("path")
        ),
        header_spec,
    )


def unescape_path(path: Column) -> Column:
    return url_decode(replace(path, lit("+"), lit("%2B")))


def _entry_name(uri: Column, folder: str) -> Column:
    path = unescape_path(uri)
    entry = regexp_extract(
        path, rf"\A[^/]*(?://[^/]*)?{re.escape(folder.rstrip('/'))}/([^/]+)", 1
    )
    return (
        when(entry == "", substring_index(path, "/", -1))
        .when(
            entry.startswith(FILE_PARTITION_PREFIX),
            unescape_path(substr(entry, lit(len(FILE_PARTITION_PREFIX) + 1))),
        )
        .otherwise(entry)
    )


def _filter_files(
    scan: DataFrame, folder: str, file_filter: FileFilter | None, *columns: Column | str
) -> DataFrame:
    """Filter a scan by file path so Spark prunes excluded files without opening them."""
    path = col("_metadata.file_path")
    file_name = _entry_name(path, files.absolute_path(scan.sparkSession, folder))
    filtered = scan.filter(file_filter(file_name, path)) if file_filter else scan
    return filtered.select(path.alias("path"), file_name.alias("file_name"), *columns)


def _scan_file_listing(spark: SparkSession, folder: str) -> DataFrame:
    with files.few_listing_tasks(spark):
        return spark.read.load(
            files.escape_glob(folder), "binaryFile", recursiveFileLookup=True
        )


def list_file_names(
    spark: SparkSession, folder: str, file_filter: FileFilter
) -> DataFrame:
    """List the ``file_name`` of each matching file in a folder, including zero-byte files."""
    file_name = _entry_name(col("path"), files.absolute_path(spark, folder))
    paths = files.input_paths(_scan_file_listing(spark, folder))
    return paths.filter(file_filter(file_name, col("path"))).select(
        file_name.alias("file_name")
    )


def list_files(
    spark: SparkSession, folder: str, file_filter: FileFilter | None = None
) -> DataFrame:
    """List ``path``, ``file_name``, ``size`` and ``modified`` time for the files ``read_delimited_files`` would read.

    Zero-byte files are omitted.
    """
    metadata_columns = col("length").alias("size"), unix_millis(
        "modificationTime"
    ).alias("modified")
    return _filter_files(
        _scan_file_listing(spark, folder), folder, file_filter, *metadata_columns
    )


def _read_first_line(uri: str) -> str | None:
    """Read the first line without decompressing the whole file. Return None if the file system or codec requires Hadoop."""
    try:
        file_system, path = fs.FileSystem.from_uri(uri)
        with io.TextIOWrapper(
            file_system.open_input_stream(path), "utf-8-sig", "replace"
        ) as reader:
            return (
                None
                if uri.endswith(_HADOOP_CODEC_EXTENSIONS)
                else reader.readline().rstrip("\n")
            )
    except (OSError, pa.ArrowException):
        return None


def _with_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column(
            "header",
            pa.array(map(_read_first_line, batch["path"].to_pylist()), pa.string()),
        )


def read_delimited_files(
    spark: SparkSession,
    folder: str,
    header_spec: HeaderSpec,
    file_filter: FileFilter | None = None,
    skipped: DataFrame | None = None,
) -> ParsedFiles:
    """Read a file or folder, applying ``file_filter``, excluding ``skipped`` names and decompressing as needed.

    ``file_name`` is the top-level entry in the folder: a file, or a subfolder of part files with a header each.
    Subfolders may use partition naming, ``file_name=<name>``. Tasks read only the first line of each file to get
    its header. If they cannot open a file directly, this falls back to scanning the first block of each file.
    """
    listing = list_files(spark, folder, file_filter).select("file_name", "path")
    listing = (
        listing if skipped is None else listing.join(skipped, "file_name", "left_anti")
    )
    header_lines = materialize(
        listing.mapInArrow(
            _with_headers, "file_name string, path string, header string"
        )
    )
    with files.few_listing_tasks(spark):
        raw_lines = spark.read.csv(
            files.escape_glob(folder),
            "line_text string",
            recursiveFileLookup=True,
            **_RAW_LINE_OPTIONS,
        )
        if not header_lines.filter(col("header").isNull()).isEmpty():
            text_scan = spark.read.text(
                files.escape_glob(folder), recursiveFileLookup=True
            )
            line_columns = monotonically_increasing_id().alias("line_id"), col(
                "value"
            ).alias("line_text")
            first_blocks = _filter_files(
                text_scan.filter(col("_metadata.file_block_start") == 0),
                folder,
                file_filter,
                *line_columns,
            )
            header_lines = listing.join(
                _extract_headers(first_blocks, header_spec.columns).drop("header_id"),
                "path",
            )
    lines = _filter_files(
        raw_lines, folder, file_filter, lit(None).alias("line_id"), "line_text"
    ).drop("file_name")
    return _parse_with_headers(
        lines, header_lines.withColumn("header_id", lit(0)), header_spec
    )
