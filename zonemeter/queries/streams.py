"""Queries that read tables as streams, run a streaming job over all available data, and return its output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from zonemeter.functions.text import finite_number
from zonemeter.jobs.answering import ANSWERS_TABLE
from zonemeter.jobs.result_store import RESPONSES_TABLE
from zonemeter.operators.scores import ZoneScores
from zonemeter.sources.log_folder import LogFolder
from zonemeter.sources.tables import read_table, read_tables, stream_table
from zonemeter.streaming import buildings, downloads, metrics, requests
from zonemeter.streaming.sink import Sink


def _run_stream_to_completion(
    job: Callable[..., StreamingQuery],
    stream: DataFrame,
    *inputs: DataFrame | ZoneScores
) -> LogFolder:
    folder = LogFolder.scratch(stream.sparkSession, "stream")
    job(stream, *inputs, Sink(folder)).awaitTermination()
    return folder


def _stream_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "zone_requests")


def _stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "metric_messages")


def _load_zone_scores(spark: SparkSession, data_dir: str) -> ZoneScores:
    return ZoneScores.precomputed(*read_tables(spark, data_dir, "buildings", "zones"))


def stream_answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer a stream of requests and return the results."""
    folder = _run_stream_to_completion(
        requests.answer,
        _stream_requests(spark, data_dir),
        _load_zone_scores(spark, data_dir),
    )
    return folder.read(ANSWERS_TABLE).drop("status")


def stream_serve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve a stream of requests through an initially empty result store and return the cache outcomes."""
    folder = _run_stream_to_completion(
        requests.serve,
        _stream_requests(spark, data_dir),
        _load_zone_scores(spark, data_dir),
    )
    return folder.read(RESPONSES_TABLE).select(
        "request_id", "cache_key", "outcome", "computed_at", "n"
    )


def stream_dedupe_ttl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the request stream, keeping requests with no unexpired result."""
    return _run_stream_to_completion(
        requests.suppress_repeats, _stream_requests(spark, data_dir)
    ).read(requests.KEPT_REQUESTS_TABLE)


def stream_zone_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize requests by zone with a one-minute inactivity gap."""
    folder = _run_stream_to_completion(
        requests.track_sessions,
        _stream_requests(spark, data_dir),
        read_table(spark, data_dir, "zones"),
    )
    return folder.read(requests.SESSIONS_TABLE)


def stream_ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the message stream into the collector's CSV log and read it back."""
    lines = _run_stream_to_completion(
        metrics.ingest, _stream_messages(spark, data_dir)
    ).lines()
    return lines.drop("file_name").withColumn("t_res", finite_number(col("t_res")))


def stream_log_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the collector's running counters."""
    return _run_stream_to_completion(
        metrics.publish_counters, _stream_messages(spark, data_dir)
    ).read(metrics.COUNTERS_TABLE)


def stream_minute_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the message stream into per-minute dashboard metrics."""
    return _run_stream_to_completion(
        metrics.publish_minutes, _stream_messages(spark, data_dir)
    ).read(metrics.MINUTES_TABLE)


def stream_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-minute sliding windows with at least three errors and an error rate of at least 20%."""
    return _run_stream_to_completion(
        metrics.raise_alerts, _stream_messages(spark, data_dir)
    ).read(metrics.ALERTS_TABLE)


def stream_lost_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests that were never reported to the collector."""
    folder = _run_stream_to_completion(
        metrics.find_unreported,
        _stream_requests(spark, data_dir),
        _stream_messages(spark, data_dir),
    )
    return folder.read(metrics.UNREPORTED_REQUESTS_TABLE)


def stream_zone_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update zone statistics from a stream of buildings."""
    stream = stream_table(spark, data_dir, "buildings")
    zones = read_table(spark, data_dir, "zones")
    return _run_stream_to_completion(
        buildings.publish_zone_figures, stream, zones
    ).read(buildings.ZONE_FIGURES_TABLE)


def stream_experiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the experiment summary from a stream of downloaded logs."""
    return _run_stream_to_completion(
        downloads.publish_summary, stream_table(spark, data_dir, "log_downloads")
    ).read(downloads.SUMMARY_TABLE)
