"""Tests that streaming output matches a single batch run across micro-batches, restarts and replays."""

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.builders import RUN, build_arrow_table, at, make_request, build_zones_df
from tests.comparison import assert_matches_sql, assert_rows
from zonemeter.functions.text import finite_number
from zonemeter.jobs.answering import ANSWERS_TABLE
from zonemeter.operators.scores import ZoneScores
from zonemeter.queries import get_reference_sql
from zonemeter.sources.tables import read_table, stream_parquet
from zonemeter.streaming import buildings, downloads, metrics, requests
from zonemeter.streaming.sink import Sink


@pytest.fixture
def feed(spark, tmp_path, folder):
    """Write one file per table and run a job until all available input is processed, starting a new query each time."""

    def run_batch(job, *static_inputs, replay=False, **batches):
        for name, batch in batches.items():
            (tmp_path / name).mkdir(exist_ok=True)
            arrow_table = (
                batch if isinstance(batch, pa.Table) else build_arrow_table(name, batch)
            )
            pq.write_table(
                arrow_table,
                tmp_path / name / f"{len(list((tmp_path / name).iterdir()))}.parquet",
            )
        if replay:
            # Simulate the last run stopping after it committed its output but before Spark checkpointed the commit.
            last_commit = max(
                Path(folder.path, "_checkpoint", "commits").glob("[0-9]*"),
                key=lambda path: int(path.name),
            )
            last_commit.unlink()
            last_commit.with_name(f".{last_commit.name}.crc").unlink()
        streams = [
            stream_parquet(spark, str(tmp_path / name), name) for name in batches
        ]
        job(*streams, *static_inputs, Sink(folder)).awaitTermination()

    return run_batch


@pytest.fixture
def feed_in_thirds(feed, small_data_dir):
    """Stream each table in three batches, sorted by the given columns or in random order, and replay the second batch."""

    def run_batches(job, *static_inputs, **sort_columns_by_table):
        tables = {}
        for name, sort_columns in sort_columns_by_table.items():
            arrow_table = pq.read_table(f"{small_data_dir}/{name}.parquet")
            shuffled = arrow_table.take(
                random.Random(7).sample(range(len(arrow_table)), len(arrow_table))
            )
            tables[name] = (
                shuffled.sort_by([(column, "ascending") for column in sort_columns])
                if sort_columns
                else shuffled
            )
        for batch_id in range(3):
            batches = {
                name: rows[len(rows) * batch_id // 3 : len(rows) * (batch_id + 1) // 3]
                for name, rows in tables.items()
            }
            feed(job, *static_inputs, replay=batch_id == 2, **batches)

    return run_batches


@pytest.fixture
def assert_ends_like(small_data_dir):
    return lambda df, query_name: assert_matches_sql(
        df, small_data_dir, get_reference_sql(query_name)
    )


@pytest.fixture(scope="module")
def zones(spark, small_data_dir):
    return read_table(spark, small_data_dir, "zones")


@pytest.fixture(scope="module")
def scores(spark, small_data_dir, zones):
    return ZoneScores.precomputed(read_table(spark, small_data_dir, "buildings"), zones)


def message(seconds, event_type="hit"):
    return (
        0,
        at(seconds),
        json.dumps({"evento": event_type, "datos": {"key": "count:A:conf=0.0"}}),
    )


def test_serving_matches_reference_sql(
    feed_in_thirds, assert_ends_like, folder, scores
):
    feed_in_thirds(requests.serve, scores, zone_requests=["arrived_at", "request_id"])
    responses_df = folder.read("responses")
    assert_ends_like(
        responses_df.select("request_id", "cache_key", "outcome", "computed_at", "n"),
        "stream_serve_requests",
    )
    assert (
        folder.lines().count()
        == responses_df.filter("payload IS NOT NULL").count()
        == responses_df.count()
    )


def test_ttl_deduplication_matches_reference_sql(
    feed_in_thirds, assert_ends_like, folder
):
    feed_in_thirds(requests.suppress_repeats, zone_requests=["ts", "request_id"])
    assert_ends_like(folder.read(requests.KEPT_REQUESTS_TABLE), "stream_dedupe_ttl")


def test_sessions_match_reference_sql(feed_in_thirds, assert_ends_like, folder, zones):
    feed_in_thirds(requests.track_sessions, zones, zone_requests=[])
    assert_ends_like(folder.read(requests.SESSIONS_TABLE), "stream_zone_sessions")


def test_ingestion_matches_reference_sql(feed_in_thirds, assert_ends_like, folder):
    feed_in_thirds(metrics.ingest, metric_messages=[])
    lines_df = (
        folder.lines()
        .drop("file_name")
        .withColumn("t_res", finite_number(col("t_res")))
    )
    assert_ends_like(lines_df, "stream_ingest_metrics")
    assert not folder.read("rejected_messages").isEmpty()


def test_unreported_requests_match_reference_sql(
    feed_in_thirds, assert_ends_like, folder
):
    feed_in_thirds(
        metrics.find_unreported, zone_requests=["arrived_at"], metric_messages=[]
    )
    assert_ends_like(
        folder.read(metrics.UNREPORTED_REQUESTS_TABLE), "stream_lost_metrics"
    )


def test_zone_stats_match_reference_sql(
    feed_in_thirds, assert_ends_like, folder, zones
):
    feed_in_thirds(buildings.publish_zone_figures, zones, buildings=[])
    assert_ends_like(folder.read(buildings.ZONE_FIGURES_TABLE), "stream_zone_stats")


def test_experiment_summary_matches_reference_sql(
    feed_in_thirds, assert_ends_like, folder
):
    feed_in_thirds(downloads.publish_summary, log_downloads=[])
    assert_ends_like(folder.read(downloads.SUMMARY_TABLE), "stream_experiment_summary")


def test_ttl_state_survives_restarts_and_is_evicted_after_expiry(feed, folder):
    batches = [
        [make_request(1, 0), make_request(2, 1, "q2")],
        [make_request(2, 1, "q2"), make_request(3, 40)],
        [],
        [make_request(4, 61)],
    ]
    for batch in batches:
        feed(requests.suppress_repeats, zone_requests=batch)
    assert_rows(
        folder.read(requests.KEPT_REQUESTS_TABLE).select("request_id"),
        [(1,), (2,), (4,)],
    )
    assert_rows(
        folder.read(requests.LIFETIMES_TABLE).select("cache_key"),
        [("count:A:conf=0.0",)],
    )


def test_request_redelivered_days_later_is_deduplicated_without_state_store(
    spark, feed, folder
):
    zones_df = build_zones_df(spark, A=(0, 1, 0, 1))
    for batch in [
        [make_request(1, 0)],
        [make_request(2, 500_000)],
        [make_request(1, 0), make_request(3, 1)],
    ]:
        feed(requests.track_sessions, zones_df, zone_requests=batch)
    assert_rows(folder.read(requests.SESSIONS_TABLE).select("n_requests"), [(1,), (2,)])
    assert not Path(folder.path, "_checkpoint", "state").exists()


def test_late_request_merges_two_sessions(spark, feed, folder):
    zones_df = build_zones_df(spark, A=(0, 1, 0, 1))
    feed(
        requests.track_sessions,
        zones_df,
        zone_requests=[make_request(1, 0), make_request(2, 60), make_request(3, 120)],
    )
    feed(
        requests.track_sessions,
        zones_df,
        zone_requests=[make_request(3, 120), make_request(4, 30)],
    )
    assert_rows(
        folder.read(requests.SESSIONS_TABLE),
        [("A", at(0), at(60), 3), ("A", at(120), at(120), 1)],
    )


def test_alert_is_retracted_when_error_rate_drops_below_threshold(feed, folder):
    feed(
        metrics.raise_alerts,
        metric_messages=[message(0, "error")] * 3 + [message(0)] * 12,
    )
    assert folder.read(metrics.ALERTS_TABLE).count() == 3
    feed(metrics.raise_alerts, metric_messages=[message(20)])
    assert_rows(folder.read(metrics.ALERTS_TABLE), [(at(-40), 15, 3, 0.2)])


def test_metric_message_matches_requests_in_preceding_six_seconds(feed, folder):
    feed(
        metrics.find_unreported,
        zone_requests=[make_request(1, 3.999999), make_request(2, 4)],
        metric_messages=[],
    )
    feed(
        metrics.find_unreported,
        zone_requests=[make_request(1, 3.999999)],
        metric_messages=[message(10)],
    )
    feed(
        metrics.find_unreported,
        zone_requests=[make_request(3, 10), make_request(4, 10.000001)],
        metric_messages=[],
    )
    assert_rows(
        folder.read(metrics.UNREPORTED_REQUESTS_TABLE).select("request_id"),
        [(1,), (4,)],
    )


def test_stale_download_does_not_overwrite_newer_download(feed, folder):
    for download_seconds, event_type, expected_count in [
        (1, "hit", 1),
        (2, "error", 0),
        (1, "miss", 0),
    ]:
        feed(
            downloads.publish_summary,
            log_downloads=[
                (0, f"{RUN}.csv", at(download_seconds), None, event_type, None, None)
            ],
        )
        assert folder.read(downloads.SUMMARY_TABLE).count() == expected_count
