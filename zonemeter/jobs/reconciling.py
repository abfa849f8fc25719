"""Job that reconciles downloads with the logs they will overwrite and saves the lines that would be lost."""

from functools import partial

from pyspark.sql import DataFrame

from zonemeter.operators.log_copies import (
    COPY_KEYS,
    with_previous_copy,
    copy_verdicts,
    diff_line_counts,
    lost_lines,
)
from zonemeter.plans.lineage import materialize, run_concurrently
from zonemeter.sources.table_folder import TableFolder

VERDICTS_TABLE = "copy_verdicts"
LOST_LINES_TABLE = "lost_lines"


def reconcile(lines: DataFrame, downloads: DataFrame, output: TableFolder) -> DataFrame:
    """Append each download's verdict to ``copy_verdicts`` and the lines it drops to ``lost_lines``; return the verdicts.

    Both tables are updated in one commit and copies that already have a verdict are skipped, so reruns are idempotent,
    even after the downloads have been applied to the logs. Neither the logs nor the downloads are modified.
    """
    pending_copies = copies = materialize(with_previous_copy(downloads))
    if output.has_table(VERDICTS_TABLE):
        pending_copies = materialize(
            copies.join(output.read(VERDICTS_TABLE), COPY_KEYS, "left_anti")
        )
    line_diffs = materialize(diff_line_counts(lines, downloads, pending_copies))
    with output.commit() as commit:
        tables = {
            VERDICTS_TABLE: copy_verdicts(line_diffs),
            LOST_LINES_TABLE: lost_lines(line_diffs),
        }
        run_concurrently(
            output.spark,
            (partial(commit.append, name, df) for name, df in tables.items()),
        )
    return output.read(VERDICTS_TABLE).join(copies, COPY_KEYS, "left_semi")
