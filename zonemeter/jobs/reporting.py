"""Jobs that build report tables from experiment logs and write them as CSV with a header."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from zonemeter.functions.experiments import LOG_SUFFIX
from zonemeter.jobs.notices import warn_per_row, warn_about_skipped_files
from zonemeter.operators import reports
from zonemeter.operators.events import filter_experiment_lines, count_outcome_latencies
from zonemeter.operators.experiments import (
    build_inventory_from_counts,
    log_inventory,
    summarize_latency_counts,
)
from zonemeter.operators.latency import GROUP_KEYS, box_plot_stats_from_counts
from zonemeter.plans.lineage import materialize, run_concurrently
from zonemeter.sources.log_folder import LogFolder
from zonemeter.sources.table_folder import TableFolder
from zonemeter.sources.tables import literal_table

# Reports derived from the summary, keyed by output table name.
SUMMARY_REPORTS = {
    "summary_text": reports.format_summary,
    "hit_rate_grid": reports.hit_rate_pivot,
    "latency_grid": reports.latency_matrix,
    "best_and_worst": reports.rank_experiments,
    "distribution_comparison": reports.compare_distributions,
    "policy_comparison": reports.compare_policies,
}


def _export_csv_tables(output: TableFolder, **tables: DataFrame) -> None:
    with output.commit() as commit:
        run_concurrently(
            output.spark,
            (partial(commit.replace, name, df, "csv") for name, df in tables.items()),
        )


def build_log_inventory(logs: LogFolder) -> DataFrame:
    """Build the ``log_inventory`` of a folder. Files missing a required column are reported and yield no lines."""
    parsed_logs = logs.scan_logs()
    warn_about_skipped_files(parsed_logs)
    return log_inventory(parsed_logs.rows, logs.log_names())


def write_experiment_report(
    logs: LogFolder, output: TableFolder | None = None
) -> DataFrame:
    """Overwrite ``summary``, the ``SUMMARY_REPORTS`` and ``skipped_files``, and return the summary.

    By default the tables are written to the log folder itself, where they are never read as logs.
    """
    latency_counts = count_outcome_latencies(logs.lines())
    summary = materialize(summarize_latency_counts(latency_counts))
    inventory = build_inventory_from_counts(latency_counts, logs.log_names())
    skipped = materialize(
        inventory.filter(col("status") != "ok").select("file_name", "status")
    )
    report_tables = {
        name: build_report(summary) for name, build_report in SUMMARY_REPORTS.items()
    }
    _export_csv_tables(
        output or logs, summary=summary, skipped_files=skipped, **report_tables
    )
    warn_per_row(
        skipped.filter(col("status") != "live_log"),
        "a file is not a usable experiment log",
    )
    return summary


def latency_report(
    lines: DataFrame, output: TableFolder, experiment: str | None = None
) -> DataFrame:
    """Write ``outcome_shares`` and ``latency_boxes`` for one or all experiments, and return them as one DataFrame.

    Experiments with no valid latency samples are listed in ``without_samples``.
    """
    if experiment is None:
        latency_counts = count_outcome_latencies(lines)
        expected_experiments = filter_experiment_lines(
            latency_counts.select("file_name").distinct()
        ).select("experiment")
    else:
        latency_counts = count_outcome_latencies(
            lines.filter(col("file_name") == experiment + LOG_SUFFIX)
        )
        expected_experiments = literal_table(
            output.spark, [(experiment,)], "experiment string"
        )
    box_stats = materialize(box_plot_stats_from_counts(latency_counts))
    without_samples = materialize(
        expected_experiments.join(box_stats, "experiment", "left_anti")
    )
    shares = box_stats.select(*GROUP_KEYS, "n", "share_pct")
    _export_csv_tables(
        output,
        outcome_shares=shares,
        latency_boxes=box_stats.drop("share_pct"),
        without_samples=without_samples,
    )
    warn_per_row(without_samples, "an experiment has no usable latency samples")
    return box_stats
