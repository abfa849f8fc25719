"""Warnings and reports about input that a job skipped."""

import logging

from pyspark.sql import DataFrame

from zonemeter.sources.delimited import ParsedFiles
from zonemeter.sources.table_folder import TableFolder

logger = logging.getLogger("zonemeter")

SKIPPED_FILES_TABLE = "set_aside"


def warn_per_row(df: DataFrame, message: str) -> None:
    """Log a warning with the first column value of each row. Rows are fetched one partition at a time."""
    for (name,) in df.select(df.columns[0]).toLocalIterator():
        logger.warning("%s: %s", message, name)


def warn_about_skipped_files(parsed_files: ParsedFiles) -> None:
    warn_per_row(parsed_files.set_aside, "a file lacks a needed column")


def report_skipped_files(
    parsed_files: ParsedFiles, output: TableFolder, table: str = SKIPPED_FILES_TABLE
) -> None:
    """Write a table of the skipped files and their ``missing_columns``, and log a warning for each file."""
    warn_about_skipped_files(
        ParsedFiles(parsed_files.rows, output.publish(table, parsed_files.set_aside))
    )
