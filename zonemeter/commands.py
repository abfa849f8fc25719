"""Job entry points for the CLI and schedulers, taking paths and scalar arguments.

Input paths point to Parquet tables with the schemas in ``zonemeter.sources.tables`` unless a command says
otherwise. ``zones`` defaults to the five built-in Santiago zones. Commands that answer requests take either
``buildings`` or ``zone_store``, a directory written by ``load_zones`` that lets them skip the spatial join.
"""

import inspect
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from zonemeter import defaults
from zonemeter.functions.experiments import LIVE_LOG
from zonemeter.jobs import (
    answering,
    exporting,
    importing,
    land_cover,
    log_upkeep,
    reconciling,
    reporting,
    result_store,
    training,
    zone_statistics,
)
from zonemeter.jobs import zone_store as zone_stores
from zonemeter.operators.scores import ZoneScores
from zonemeter.queries import discover_queries
from zonemeter.sources.deliveries import read_delivery, read_outlines
from zonemeter.sources.log_folder import LogFolder
from zonemeter.sources.table_folder import TableFolder
from zonemeter.sources.tables import (
    read_parquet,
    default_santiago_zones,
    stream_parquet,
)
from zonemeter.streaming import buildings as building_streams
from zonemeter.streaming import downloads as download_streams
from zonemeter.streaming import metrics as metric_streams
from zonemeter.streaming import requests as request_streams
from zonemeter.streaming.sink import Sink


def _load_zones(spark: SparkSession, path: str | None) -> DataFrame:
    return read_parquet(spark, path, "zones") if path else default_santiago_zones(spark)


def _load_zone_scores(
    spark: SparkSession,
    buildings: str | None,
    zones: str | None,
    zone_store: str | None,
    repeated: bool = False,
) -> ZoneScores:
    if bool(buildings) == bool(zone_store):
        raise ValueError("name either the buildings or a zone store")
    if zone_store:
        return zone_stores.scores(TableFolder(spark, zone_store), repeated)
    make_scores = ZoneScores.precomputed if repeated else ZoneScores.of_buildings
    return make_scores(
        read_parquet(spark, buildings, "buildings"), _load_zones(spark, zones)
    )


def _create_sink(spark: SparkSession, folder: str, interval: str | None) -> Sink:
    return Sink(TableFolder(spark, folder), interval)


def query(
    spark: SparkSession,
    name: str,
    data: str,
    output: str | None = None,
    confidence_min: float | None = None,
    bins: int | None = None,
) -> DataFrame:
    """Run a standard query on a data directory and optionally write the result to an output directory."""
    queries = discover_queries()
    if name not in queries:
        raise ValueError(
            f"unknown query {name}; choose from {', '.join(sorted(queries))}"
        )
    params = {
        key: value
        for key, value in {"confidence_min": confidence_min, "bins": bins}.items()
        if value is not None
    }
    if unknown := params.keys() - inspect.signature(queries[name]).parameters:
        raise ValueError(f"{name} takes no {' or '.join(sorted(unknown))}")
    result = queries[name](spark, data, **params)
    return TableFolder(spark, output).publish(name, result) if output else result


def import_buildings(
    spark: SparkSession, delivery: str, data: str, zones: str | None = None
) -> DataFrame:
    """Initialize a data directory with the zones and the buildings from a directory of CSV files."""
    buildings_df = importing.import_buildings(spark, delivery, data)
    importing.import_table(_load_zones(spark, zones), data, "zones")
    return buildings_df


def import_logs(spark: SparkSession, logs: str, data: str) -> DataFrame:
    """Import a directory of CSV logs as the event log table of a data directory."""
    return importing.import_logs(LogFolder(spark, logs), data)


def load_zones(
    spark: SparkSession, delivery: str, output: str, zones: str | None = None
) -> DataFrame:
    """Load a directory of building CSV files into the zone store and show a per-zone summary."""
    return zone_stores.load(
        delivery, _load_zones(spark, zones), TableFolder(spark, output)
    )


def ask(
    spark: SparkSession,
    store: str,
    query_type: str,
    zone: str,
    zone_b: str | None = None,
    confidence_min: float = defaults.CONFIDENCE_MIN,
    bins: int = defaults.BINS,
) -> str:
    """Answer a single request from the zone store and return the result as JSON."""
    return zone_stores.ask(
        TableFolder(spark, store), query_type, zone, zone_b, confidence_min, bins
    )


def merge_delivery(
    spark: SparkSession,
    delivery: str,
    buildings: str,
    output: str,
    zones: str | None = None,
) -> DataFrame:
    """Merge a directory of CSV files into the zone statistics, initialized from the buildings on the first run."""
    folder = TableFolder(spark, output)
    zones_df = _load_zones(spark, zones)
    if not folder.has_table(zone_statistics.STATISTICS_TABLE):
        zone_statistics.start(
            read_parquet(spark, buildings, "buildings"), zones_df, folder
        )
    zone_statistics.merge_delivery(read_delivery(spark, delivery), zones_df, folder)
    return zone_statistics.current(folder)


def built_cover(
    spark: SparkSession,
    delivery: str,
    output: str,
    zones: str | None = None,
    confidence_min: float = defaults.CONFIDENCE_MIN,
) -> DataFrame:
    """Compute each zone's building coverage from the footprint polygons in a directory of CSV files."""
    outlines = read_outlines(spark, delivery)
    return land_cover.measure_built_cover(
        outlines, _load_zones(spark, zones), TableFolder(spark, output), confidence_min
    )


def answer(
    spark: SparkSession,
    requests: str,
    output: str,
    buildings: str | None = None,
    zones: str | None = None,
    zone_store: str | None = None,
) -> DataFrame:
    """Validate and answer a table of requests."""
    requests_df = read_parquet(spark, requests, "zone_requests")
    scores = _load_zone_scores(spark, buildings, zones, zone_store)
    return answering.answer(requests_df, scores, TableFolder(spark, output))


def serve(
    spark: SparkSession,
    requests: str,
    store: str,
    buildings: str | None = None,
    zones: str | None = None,
    zone_store: str | None = None,
    ttl_seconds: float = defaults.TTL_SECONDS,
    run_id: str | None = None,
) -> DataFrame:
    """Serve a table of requests through the result store and log each outcome."""
    requests_df = read_parquet(spark, requests, "zone_requests")
    scores = _load_zone_scores(spark, buildings, zones, zone_store)
    return result_store.serve(
        requests_df, scores, TableFolder(spark, store), ttl_seconds, run_id=run_id
    )


def refresh(
    spark: SparkSession,
    requests: str,
    store: str,
    as_of: datetime,
    buildings: str | None = None,
    zones: str | None = None,
    zone_store: str | None = None,
    ttl_seconds: float = defaults.TTL_SECONDS,
) -> DataFrame:
    """Compute the requested results that are missing or stale in the result store."""
    requests_df = read_parquet(spark, requests, "zone_requests")
    scores = _load_zone_scores(spark, buildings, zones, zone_store)
    return result_store.refresh(
        requests_df, scores, TableFolder(spark, store), as_of, ttl_seconds
    )


def invalidate(
    spark: SparkSession, delivery: str, store: str, zones: str | None = None
) -> DataFrame:
    """Invalidate the cached results affected by a directory of new building CSV files."""
    return result_store.invalidate(
        read_delivery(spark, delivery).rows,
        _load_zones(spark, zones),
        TableFolder(spark, store),
    )


def expire(
    spark: SparkSession,
    store: str,
    as_of: datetime,
    ttl_seconds: float = defaults.TTL_SECONDS,
) -> DataFrame:
    """Delete expired results from the result store."""
    return result_store.expire(TableFolder(spark, store), as_of, ttl_seconds)


def append_messages(spark: SparkSession, messages: str, logs: str) -> DataFrame:
    """Append a table of metric messages to the live log."""
    return log_upkeep.append_messages(
        read_parquet(spark, messages, "metric_messages"), LogFolder(spark, logs)
    )


def reconcile(spark: SparkSession, logs: str, downloads: str, output: str) -> DataFrame:
    """Compare downloaded logs with the logs they would overwrite and save the lines that would be lost."""
    downloads_df = read_parquet(spark, downloads, "log_downloads")
    return reconciling.reconcile(
        LogFolder(spark, logs).lines(), downloads_df, TableFolder(spark, output)
    )


def apply_downloads(spark: SparkSession, downloads: str, logs: str) -> DataFrame:
    """Overwrite logs with their latest downloaded versions."""
    return log_upkeep.apply_downloads(
        read_parquet(spark, downloads, "log_downloads"), LogFolder(spark, logs)
    )


def rotate(
    spark: SparkSession,
    logs: str,
    distribution: str,
    policy: str,
    memory: str,
    run_id: str | None = None,
) -> DataFrame:
    """Archive the live log as an experiment log and start a new one."""
    return log_upkeep.rotate_live_log(
        LogFolder(spark, logs), distribution, policy, memory, run_id
    )


def log_stats(spark: SparkSession, logs: str) -> DataFrame:
    """Show the counters for every log in a directory."""
    return log_upkeep.compute_log_counters(LogFolder(spark, logs))


def report(spark: SparkSession, logs: str, output: str | None = None) -> DataFrame:
    """Write the experiment summary and comparison tables, by default to the log directory."""
    return reporting.write_experiment_report(
        LogFolder(spark, logs), TableFolder(spark, output or logs)
    )


def export_table(spark: SparkSession, folder: str, table: str, file: str) -> None:
    """Export the current contents of a table to a single CSV file."""
    exporting.export_csv(TableFolder(spark, folder).read(table), file)


def export_log(spark: SparkSession, logs: str, file: str, name: str = LIVE_LOG) -> None:
    """Export a log (the live log by default) to a single CSV file."""
    exporting.export_log(LogFolder(spark, logs), name, file)


def publish(spark: SparkSession, logs: str, folder: str) -> DataFrame:
    """Publish every log and the experiment summary as plain CSV files and show an overview of their contents."""
    return exporting.publish_experiments(LogFolder(spark, logs), folder)


def latency_report(
    spark: SparkSession,
    logs: str,
    output: str | None = None,
    experiment: str | None = None,
) -> DataFrame:
    """Write outcome proportions and latency box-plot statistics for one or all experiments."""
    return reporting.latency_report(
        LogFolder(spark, logs).lines(), TableFolder(spark, output or logs), experiment
    )


def type_zones(
    spark: SparkSession, buildings: str, output: str, zones: str | None = None
) -> DataFrame:
    """Cluster zones into four types and save the model."""
    buildings_df = read_parquet(spark, buildings, "buildings")
    return training.train_zone_types(
        buildings_df, _load_zones(spark, zones), TableFolder(spark, output)
    )


def train_hit_model(
    spark: SparkSession, lines: str, held_out_from: datetime, output: str
) -> DataFrame:
    """Train a cache-hit probability model on an event log table and show its metrics on the holdout period."""
    folder = TableFolder(spark, output)
    training.train_hit_probability(
        read_parquet(spark, lines, "event_log"), held_out_from, folder
    )
    return folder.read(training.EVALUATION_TABLE)


def train_latency_model(
    spark: SparkSession,
    lines: str,
    buildings: str,
    held_out_from: datetime,
    output: str,
    zones: str | None = None,
) -> DataFrame:
    """Train a cache-miss latency model on an event log table and show its metrics on the holdout period."""
    folder = TableFolder(spark, output)
    tables = (
        read_parquet(spark, lines, "event_log"),
        read_parquet(spark, buildings, "buildings"),
        _load_zones(spark, zones),
    )
    training.train_miss_latency(*tables, held_out_from, folder)
    return folder.read(training.EVALUATION_TABLE)


def forecast(
    spark: SparkSession, requests: str, day: datetime, output: str
) -> DataFrame:
    """Forecast a day's hourly request volume from all preceding days."""
    return training.forecast_volume(
        read_parquet(spark, requests, "zone_requests"), day, TableFolder(spark, output)
    )


def stream_answers(
    spark: SparkSession,
    source: str,
    output: str,
    buildings: str | None = None,
    zones: str | None = None,
    zone_store: str | None = None,
    interval: str | None = None,
) -> None:
    """Answer requests streamed from a directory."""
    requests = stream_parquet(spark, source, "zone_requests")
    scores = _load_zone_scores(spark, buildings, zones, zone_store, repeated=True)
    request_streams.answer(
        requests, scores, _create_sink(spark, output, interval)
    ).awaitTermination()


def stream_serve(
    spark: SparkSession,
    source: str,
    store: str,
    buildings: str | None = None,
    zones: str | None = None,
    zone_store: str | None = None,
    interval: str | None = None,
) -> None:
    """Stream requests from a directory and serve them through the result store."""
    requests = stream_parquet(spark, source, "zone_requests")
    scores = _load_zone_scores(spark, buildings, zones, zone_store, repeated=True)
    request_streams.serve(
        requests, scores, _create_sink(spark, store, interval)
    ).awaitTermination()


def stream_dedupe(
    spark: SparkSession, source: str, output: str, interval: str | None = None
) -> None:
    """Deduplicate a request stream, emitting only requests that no unexpired result could serve."""
    requests = stream_parquet(spark, source, "zone_requests")
    request_streams.suppress_repeats(
        requests, _create_sink(spark, output, interval)
    ).awaitTermination()


def stream_sessions(
    spark: SparkSession,
    source: str,
    output: str,
    zones: str | None = None,
    interval: str | None = None,
) -> None:
    """Sessionize a request stream by zone."""
    requests = stream_parquet(spark, source, "zone_requests")
    request_streams.track_sessions(
        requests, _load_zones(spark, zones), _create_sink(spark, output, interval)
    ).awaitTermination()


def stream_ingest(
    spark: SparkSession, source: str, logs: str, interval: str | None = None
) -> None:
    """Stream metric messages from a directory and append them to the live log."""
    messages = stream_parquet(spark, source, "metric_messages")
    metric_streams.ingest(
        messages, _create_sink(spark, logs, interval)
    ).awaitTermination()


def stream_collect(
    spark: SparkSession, source: str, logs: str, interval: str | None = None
) -> None:
    """Stream JSON lines from a directory of text files, timestamp them and append them to the live log."""
    metric_streams.collect(
        spark.readStream.text(source), _create_sink(spark, logs, interval)
    ).awaitTermination()


def stream_dashboard(
    spark: SparkSession, source: str, output: str, interval: str | None = None
) -> None:
    """Maintain counters, per-minute metrics and error alerts for a message stream, each in its own subdirectory."""
    jobs = {
        metric_streams.COUNTERS_TABLE: metric_streams.publish_counters,
        metric_streams.MINUTES_TABLE: metric_streams.publish_minutes,
        metric_streams.ALERTS_TABLE: metric_streams.raise_alerts,
    }
    messages = stream_parquet(spark, source, "metric_messages")
    for streaming_query in [
        job(messages, _create_sink(spark, f"{output}/{name}", interval))
        for name, job in jobs.items()
    ]:
        streaming_query.awaitTermination()


def stream_unreported(
    spark: SparkSession,
    requests: str,
    messages: str,
    output: str,
    interval: str | None = None,
) -> None:
    """Find streamed requests that have no matching metric message."""
    streams = stream_parquet(spark, requests, "zone_requests"), stream_parquet(
        spark, messages, "metric_messages"
    )
    metric_streams.find_unreported(
        *streams, _create_sink(spark, output, interval)
    ).awaitTermination()


def stream_zones(
    spark: SparkSession,
    source: str,
    output: str,
    zones: str | None = None,
    interval: str | None = None,
) -> None:
    """Maintain per-zone statistics for buildings streamed from a directory."""
    buildings = stream_parquet(spark, source, "buildings")
    sink = _create_sink(spark, output, interval)
    building_streams.publish_zone_figures(
        buildings, _load_zones(spark, zones), sink
    ).awaitTermination()


def stream_summary(
    spark: SparkSession, source: str, output: str, interval: str | None = None
) -> None:
    """Maintain the experiment summary for log downloads streamed from a directory."""
    downloads = stream_parquet(spark, source, "log_downloads")
    download_streams.publish_summary(
        downloads, _create_sink(spark, output, interval)
    ).awaitTermination()
