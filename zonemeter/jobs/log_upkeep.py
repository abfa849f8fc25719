"""Log folder maintenance jobs: appending messages, applying downloads and rotating the live log."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    unix_micros,
    when,
)

from zonemeter.functions.experiments import LIVE_LOG, build_experiment_file_name
from zonemeter.functions.numeric import null_to_zero
from zonemeter.functions.text import finite_number
from zonemeter.functions.times import MILLISECOND, to_epoch_micros, parse_time
from zonemeter.jobs.notices import logger
from zonemeter.operators import metrics
from zonemeter.operators.events import log_counters, with_outcome_and_latency
from zonemeter.operators.experiments import get_latest_downloads
from zonemeter.plans.joins import lookup
from zonemeter.plans.lineage import materialize, run_concurrently
from zonemeter.sources import files
from zonemeter.sources.log_folder import (
    LogFolder,
    append_to_log,
    move_log,
    replace_logs,
)
from zonemeter.sources.table_folder import Commit
from zonemeter.sources.tables import empty_table
from zonemeter.sources.whole_files import cut_to_header

REJECTED_MESSAGES_TABLE = "rejected_messages"

_COUNT_COLUMNS = ("n_rows", "hits", "misses", "errors")


def compute_log_counters(logs: LogFolder) -> DataFrame:
    """Compute the collector's counters for every log in the folder, including empty logs."""
    return log_counters(logs.lines(), logs.log_names())


def record_messages(commit: Commit, flattened: DataFrame, merge: bool = False) -> None:
    """Append accepted messages to the live log, and rejected ones with their reason to ``rejected_messages``."""
    writes = (
        partial(append_to_log, commit, LIVE_LOG, metrics.log_lines(flattened), merge),
        partial(
            commit.append,
            REJECTED_MESSAGES_TABLE,
            metrics.get_rejected_messages(flattened),
        ),
    )
    run_concurrently(flattened.sparkSession, writes)


def read_collected_messages(
    logs: LogFolder, since: datetime, until: datetime
) -> DataFrame:
    """Read every message the collector ingested from the live log and ``rejected_messages``.

    For ``accepted`` messages, ``stamped`` is true if the logged timestamp is within the given range, and ``t_res`` is
    returned as ``latency`` if it parses and as ``junk_latency`` otherwise. Rejected messages have only ``raw_line``.
    """
    # The collector's clock has millisecond resolution.
    time_range = to_epoch_micros(since) // MILLISECOND * MILLISECOND, to_epoch_micros(
        until
    )
    latency = finite_number(col("t_res"))
    accepted = logs.lines(LIVE_LOG).select(
        lit(True).alias("accepted"),
        coalesce(
            unix_micros(parse_time(col("ts_text"))).between(*time_range), lit(False)
        ).alias("stamped"),
        "evento",
        "cache_key",
        latency.alias("latency"),
        when(latency.isNull(), col("t_res")).alias("junk_latency"),
    )
    rejected = logs.read_or(
        REJECTED_MESSAGES_TABLE, empty_table(logs.spark, "body string")
    )
    rejected = rejected.selectExpr(
        "false AS accepted", "false AS stamped", "body AS raw_line"
    )
    return accepted.unionByName(rejected, allowMissingColumns=True)


def _summarize_log_growth(before: DataFrame, after: DataFrame) -> DataFrame:
    event_type = coalesce("evento", lit("")).alias("evento")
    grouped_after = with_outcome_and_latency(after).groupBy(event_type)
    return (
        grouped_after.agg(
            count("*").alias("rows_after"),
            count_distinct("cache_key").alias("n_keys"),
            count("latency").alias("n_latencies"),
        )
        .join(before.groupBy(event_type).count(), "evento", "left")
        .select(
            "evento",
            null_to_zero("count").alias("rows_before"),
            "rows_after",
            "n_keys",
            "n_latencies",
        )
    )


def append_messages(messages: DataFrame, logs: LogFolder) -> DataFrame:
    """Append a batch of messages to the live log, and return the log's counts for each raw ``evento`` value."""
    before = logs.lines(LIVE_LOG)
    with logs.commit() as commit:
        record_messages(commit, materialize(metrics.flatten_messages(messages)))
    return _summarize_log_growth(before, logs.lines(LIVE_LOG))


def replace_logs_with_downloads(downloads: DataFrame, logs: LogFolder) -> DataFrame:
    """Overwrite each downloaded log with its latest copy, and return their ``file_name`` and ``downloaded_at``."""
    latest_downloads = materialize(get_latest_downloads(downloads))
    with logs.commit() as commit:
        replace_logs(
            commit,
            lookup(downloads, latest_downloads, latest_downloads.columns, "left_semi"),
        )
    return latest_downloads


def apply_downloads(downloads: DataFrame, logs: LogFolder) -> DataFrame:
    """Run ``replace_logs_with_downloads``, and return the ``action`` and counts for every log."""
    existing_logs = logs.log_names().withColumn("existed", lit(True))
    latest_downloads = replace_logs_with_downloads(downloads, logs)
    action = (
        when(col("downloaded_at").isNull(), "untouched")
        .when(col("existed"), "replaced")
        .otherwise("added")
    )
    return (
        compute_log_counters(logs)
        .join(existing_logs, "file_name", "left")
        .join(latest_downloads, "file_name", "left")
        .select("file_name", action.alias("action"), "downloaded_at", *_COUNT_COLUMNS)
    )


def _was_just_archived(logs: LogFolder, archive_name: str) -> bool:
    """Return whether the live log was last rotated into this archive and nothing has been logged since."""
    same_commit = logs.catalogue(LIVE_LOG).join(
        logs.catalogue(archive_name), "log_version", "left_semi"
    )
    return (
        not same_commit.filter(col("place").isNull()).isEmpty()
        and logs.lines(LIVE_LOG).isEmpty()
    )


def rotate_live_log(
    logs: LogFolder,
    distribution: str,
    eviction_policy: str,
    memory: str,
    run_id: str | None = None,
) -> DataFrame:
    """Archive the live log under a finished experiment's name, truncate it, and return the counts for every log.

    Both steps share one commit, so an interruption never loses data. Only after the commit is a plain-file live log
    truncated to its header, by renaming a temporary file over it. A retry completes only that last step; it is
    detected by its ``run_id``, or by there being nothing new to archive.
    """
    archive_name = build_experiment_file_name(distribution, eviction_policy, memory)
    if logs.has_run(run_id) if run_id else _was_just_archived(logs, archive_name):
        archived_state = logs.hidden_plain_files(LIVE_LOG).first()
    else:
        archived_state = logs.plain_states(LIVE_LOG).first()
        if archived_state and not logs.scan_logs(LIVE_LOG).set_aside.isEmpty():
            raise ValueError(
                f"{LIVE_LOG} lacks a needed column, so its lines cannot be archived"
            )
        with logs.commit(run_id) as commit:
            move_log(commit, LIVE_LOG, archive_name)
    if archived_state and files.is_file(
        logs.spark, live_log_path := f"{logs.path}/{LIVE_LOG}"
    ):
        cut_to_header(live_log_path, archived_state.size)
    if logs.lines(archive_name).isEmpty():
        logger.warning("the archived log is empty: %s", archive_name)
    return compute_log_counters(logs).select("file_name", *_COUNT_COLUMNS)
