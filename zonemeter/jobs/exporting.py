"""Jobs that export tables and logs of any size for tools that expect a single CSV file at a fixed path."""

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    octet_length,
    when,
)
from pyspark.sql.types import StructType, TimestampType

from zonemeter.functions.experiments import SUMMARY_FILE, to_log_file_name
from zonemeter.functions.numeric import null_to_zero
from zonemeter.functions.text import format_csv_record
from zonemeter.functions.times import iso_text
from zonemeter.jobs.notices import warn_about_skipped_files
from zonemeter.operators.events import with_outcome_and_latency
from zonemeter.operators.experiments import experiment_summary
from zonemeter.plans.lineage import (
    with_columns_evaluated_once,
    kept_in_columns,
    materialize,
    materialize_with_metrics,
)
from zonemeter.sources import files
from zonemeter.sources.delimited import ParsedFiles, unescape_path
from zonemeter.sources.log_folder import LINE_COLUMNS, LOG_HEADER, LogFolder
from zonemeter.sources.table_folder import FORMAT_OPTIONS
from zonemeter.sources.tables import literal_table
from zonemeter.sources.whole_files import write_files


def _with_csv_header(file_names: DataFrame, columns: Sequence[str]) -> DataFrame:
    return file_names.select(
        "file_name", format_csv_record(*map(lit, columns)).alias("header")
    )


def _to_csv_header_and_lines(
    rows: DataFrame, file_name: str
) -> tuple[DataFrame, DataFrame]:
    """Serialize a DataFrame to a CSV header and data lines. Timestamps are formatted in UTC."""
    values = (
        iso_text(rows[i]) if field.dataType == TimestampType() else rows[i]
        for i, field in enumerate(rows.schema)
    )
    lines = rows.select(
        lit(file_name).alias("file_name"), format_csv_record(*values).alias("text")
    )
    return (
        _with_csv_header(
            literal_table(rows.sparkSession, [(file_name,)], "file_name string"),
            rows.columns,
        ),
        lines,
    )


def export_csv(rows: DataFrame, path: str) -> None:
    """Write a DataFrame of scalar columns to a single CSV file, preserving row order."""
    folder, file_name = posixpath.split(path)
    header, lines = _to_csv_header_and_lines(rows, file_name)
    numbered_lines = materialize(
        lines.withColumn("number", monotonically_increasing_id())
    )
    write_files(header, numbered_lines, folder, ["number"], escaped=False)


def export_log(logs: LogFolder, file_name: str, path: str) -> None:
    """Export the current contents of a log, sorted by timestamp."""
    folder, target_name = posixpath.split(path)
    lines = logs.lines(file_name).select(*LINE_COLUMNS).toDF(*LOG_HEADER)
    write_files(*_to_csv_header_and_lines(lines, target_name), folder, escaped=False)


def _read_published_files(
    entries: DataFrame, folder: str, summary_schema: StructType, has_line_breaks: bool
) -> DataFrame:
    """Compute statistics for each published file. Large files are split across tasks unless a field has a line break."""
    options = FORMAT_OPTIONS["csv"] | {"multiLine": has_line_breaks}

    def read_csv(path: str, schema: StructType | str) -> DataFrame:
        df = entries.sparkSession.read.load(
            files.escape_glob(path), "csv", schema, **options
        )
        return df.withColumn("entry", col("_metadata.file_name"))

    def aggregate_by_file(rows: DataFrame, **aggregates: Column) -> DataFrame:
        stats = rows.groupBy("entry").agg(
            count("*").alias("n_rows"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
        return with_columns_evaluated_once(stats, entry=unescape_path(col("entry")))

    event_type = col("evento")
    is_log = col("entry") != SUMMARY_FILE
    log_stats = aggregate_by_file(
        read_csv(folder, ", ".join(f"{name} string" for name in LOG_HEADER)).filter(
            is_log
        ),
        hits=count_if(event_type == "hit"),
        misses=count_if(event_type == "miss"),
        field_bytes=F.sum(
            sum(null_to_zero(octet_length(name)).cast("long") for name in LOG_HEADER)
        ),
    )
    summary = read_csv(f"{folder}/{SUMMARY_FILE}", summary_schema)
    summary_stats = aggregate_by_file(
        summary, hits=F.sum("hits"), misses=F.sum("misses")
    )
    return entries.join(
        log_stats.unionByName(summary_stats, allowMissingColumns=True), "entry", "left"
    ).select(
        "file_name",
        when(is_log, "log").otherwise("summary").alias("kind"),
        *(null_to_zero(name).alias(name) for name in ("n_rows", "hits", "misses")),
        when(is_log, null_to_zero("field_bytes")).alias("field_bytes"),
    )


@dataclass(frozen=True)
class Publication:
    """The result of publishing to a ``folder``: all file ``entries``, the log ``versions`` and the ``summary``."""

    folder: str
    entries: DataFrame
    versions: DataFrame
    summary: DataFrame
    has_line_breaks: bool


def publish_files(
    logs: LogFolder, folder: str, previous: Publication | None = None
) -> Publication:
    """Publish every log, sorted by timestamp, and the experiment summary as one CSV file each.

    Each file is replaced atomically, so an interrupted run leaves no partial file or stale copy. The summary takes
    precedence over a log with the same name, and files that are not logs are reported and skipped.

    To publish incrementally, pass the ``previous`` publication; nothing else may have modified the folder since.
    Logs whose version is unchanged then keep their files and summary rows, and are not read.
    """
    if files.absolute_path(logs.spark, folder) == files.absolute_path(
        logs.spark, logs.path
    ):
        raise ValueError(
            "published files would be taken for new logs; name a folder other than that of the logs"
        )
    if previous and previous.folder != folder:
        raise ValueError(
            f"the earlier publication went to another folder: {previous.folder}"
        )
    is_log = col("file_name") != SUMMARY_FILE
    # Snapshot the versions before reading lines, so that a concurrent change is never marked as published.
    versions = materialize(logs.latest_versions().filter(is_log))
    unchanged = (
        materialize(versions.join(previous.versions, versions.columns, "left_semi"))
        if previous
        else None
    )
    parsed_logs = logs.scan_logs(skipped=unchanged)
    file_names = (
        logs.log_names()
        .filter(is_log)
        .join(parsed_logs.set_aside, "file_name", "left_anti")
    )
    csv_lines = with_outcome_and_latency(parsed_logs.rows.filter(is_log)).select(
        "file_name",
        format_csv_record(*map(col, LINE_COLUMNS)).alias("text"),
        "outcome",
        "latency",
    )
    # A field with a line break is always quoted, so checking for a quote first skips the regex for most lines.
    has_embedded_newline = col("text").contains('"') & col("text").rlike(
        r"[\r\n](?!\z)"
    )
    with kept_in_columns(csv_lines) as lines:
        sizes, observed_metrics = materialize_with_metrics(
            lines.groupBy("file_name").agg(
                count("*").alias("lines"),
                bool_or(has_embedded_newline).alias("breaks_line"),
            ),
            has_line_breaks=bool_or(
                col("breaks_line") | col("file_name").rlike(r"[\r\n]")
            ),
        )
        summary = experiment_summary(lines, parsed=True)
        if previous:
            unchanged_summary = previous.summary.join(
                unchanged,
                to_log_file_name(col("experiment")) == col("file_name"),
                "left_semi",
            )
            summary, file_names = summary.unionByName(
                unchanged_summary
            ), file_names.join(unchanged, "file_name", "left_anti")
        summary = materialize(summary)
        summary_header, summary_lines = _to_csv_header_and_lines(summary, SUMMARY_FILE)
        headers = _with_csv_header(file_names, LOG_HEADER).union(summary_header)
        entries = write_files(
            headers,
            lines.select("file_name", "text").union(summary_lines),
            folder,
            sizes=sizes,
        )
    warn_about_skipped_files(
        ParsedFiles(parsed_logs.rows, parsed_logs.set_aside.filter(is_log))
    )
    has_line_breaks = bool(observed_metrics["has_line_breaks"])
    if previous:
        entries = materialize(
            entries.unionByName(
                previous.entries.join(unchanged, "file_name", "left_semi")
            )
        )
        has_line_breaks |= previous.has_line_breaks
    return Publication(folder, entries, versions, summary, has_line_breaks)


def publish_experiments(
    logs: LogFolder, folder: str, previous: Publication | None = None
) -> DataFrame:
    """Run ``publish_files``, then read back all published files and return their statistics.

    Each row has the file's ``kind``, its row, hit and miss counts and, for logs, the total bytes in all fields.
    """
    publication = publish_files(logs, folder, previous)
    return _read_published_files(
        publication.entries,
        folder,
        publication.summary.schema,
        publication.has_line_breaks,
    )
