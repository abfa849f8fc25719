"""Oversized histogram requests fail without affecting other requests, and lookups read only the requested zones."""

import json

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.builders import (
    NAN,
    build_arrow_table,
    at,
    build_buildings_df,
    get_physical_plan,
    make_request,
    settings,
    table,
    build_zones_df,
)
from tests.comparison import assert_rows, collect_sorted_rows
from zonemeter.jobs import answering, result_store, zone_store
from zonemeter.operators import answers
from zonemeter.operators.scores import ZoneScores
from zonemeter.plans import shards
from zonemeter.sources.table_folder import TableFolder
from zonemeter.sources.tables import stream_parquet
from zonemeter.streaming import requests as request_streams
from zonemeter.streaming.sink import Sink

MAX_INT32 = 2**31 - 1
HUGE_KEY = f"confidence_dist:A:bins={MAX_INT32}"
COUNT_KEY = "count:A:conf=0.0"
EMPTY_KEY = f"confidence_dist:B:bins={MAX_INT32}"
REQUESTS = [
    make_request(1, 0, "q5", bins=MAX_INT32),
    make_request(2),
    make_request(3, 0, "q5", "B", bins=MAX_INT32),
]
EXPECTED_ANSWERS = [
    (1, "too_large", True, None, None),
    (2, "ok", True, 2, None),
    (3, "ok", True, None, []),
]
ANSWER_COLUMNS = ("request_id", "status", "is_valid", "n", "bucket_counts")


@pytest.fixture(scope="module")
def land(spark):
    buildings_df = build_buildings_df(
        spark, [(0.5, 0.5, 1.0, 0.25), (0.5, 0.5, 1.0, 0.2501)]
    )
    return buildings_df, build_zones_df(
        spark, A=(0, 1, 0, 1), B=(2, 3, 2, 3), C=(0, 2, 0, 2)
    )


@pytest.fixture(scope="module")
def scores(land):
    return ZoneScores.of_buildings(*land)


def test_oversized_request_does_not_affect_other_requests(spark, scores, folder):
    extra_requests = [
        make_request(4, 0, "q5", bins=2**28),
        make_request(5, 0, "q5", bins=50_000),
        make_request(6, 0, "q5", "C", bins=4),
    ]
    bucket_counts = np.histogram([0.25, 0.2501], 50_000, (0, 1))[0].tolist()
    expected = [
        (4, "too_large", True, None, None),
        (5, "ok", True, None, bucket_counts),
        (6, "ok", True, None, [0, 2, 0, 0]),
    ]
    result_df = answering.answer(
        table(spark, "zone_requests", REQUESTS + extra_requests), scores, folder
    )
    assert_rows(result_df.select(*ANSWER_COLUMNS), EXPECTED_ANSWERS + expected)


def test_empty_buckets_are_filled_after_last_shuffle(spark, scores):
    plan = get_physical_plan(
        answers.answer_requests(table(spark, "zone_requests", REQUESTS), scores)
    )
    after_join, _, before_join = plan.partition("Join")
    assert "array_repeat" in after_join and "array_repeat" not in before_join


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10MB"])
def test_requests_get_correct_answers_despite_cache_key_collisions(
    spark, land, broadcast_bytes
):
    populated_bounds = (0, 1, 0, 1)
    empty_bounds = (2, 3, 2, 3)
    zones_df = build_zones_df(
        spark,
        **{
            "A": populated_bounds,
            "A:B": empty_bounds,
            "B:C": empty_bounds,
            "C": populated_bounds,
        },
    )
    comparison_requests = [
        make_request(1, 0, "q4", "A", "B:C"),
        make_request(2, 0, "q4", "A:B", "C"),
        make_request(3, 0, "q4"),
    ]
    count_requests = [
        make_request(4, confidence_min=-0.0),
        make_request(5, zone_b="?", bins=0),
        make_request(6, confidence_min=NAN),
    ]
    requests_df = table(
        spark,
        "zone_requests",
        [*comparison_requests, *count_requests, make_request(7, 0, "count")] * 2,
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        result_df = answers.answer_requests(
            requests_df, ZoneScores.of_buildings(land[0], zones_df)
        )
        expected_comparisons = [
            (1, "ok", None, "A"),
            (2, "ok", None, "C"),
            (3, "missing_zone_b", None, None),
        ]
        expected_counts = [
            (4, "ok", 2, None),
            (5, "ok", 2, None),
            (6, "ok", 0, None),
            (7, "bad_query", None, None),
        ]
        assert_rows(
            result_df.select("request_id", "status", "n", "winner"),
            expected_comparisons + expected_counts,
        )


def test_max_answer_bytes_applies_per_output_format(spark, scores):
    requests_df = table(
        spark,
        "zone_requests",
        [make_request(1, 0, "q5", bins=2), make_request(2, 0, "q5", bins=100)],
    )
    with settings(spark, {answers.MAX_ANSWER_BYTES: "4096"}):
        assert_rows(
            answers.answer_requests(requests_df, scores).selectExpr(
                "size(bucket_counts)"
            ),
            [(2,), (100,)],
        )
        large_row, small_row = collect_sorted_rows(
            answers.encode_responses(requests_df, scores).select(
                "cache_key", "distribucion", "payload"
            )
        )
    assert large_row[1] is None and list(json.loads(large_row[2])) == ["error"]
    assert len(small_row[1]) == len(json.loads(small_row[2])["distribucion"]) == 2


def test_serve_always_returns_error_for_oversized_key_and_never_caches_it(
    spark, scores, folder
):
    requests_df = table(
        spark,
        "zone_requests",
        [*REQUESTS, make_request(4, 1, "q5", bins=MAX_INT32), make_request(5, 1)],
    )
    served_df = result_store.serve(requests_df, scores, folder)
    outcomes_df = served_df.selectExpr(
        "request_id", "outcome", "computed_at", """startswith(payload, '{"error"')"""
    )
    error = ("error", None, True)
    miss = ("miss", at(0), False)
    assert_rows(
        outcomes_df,
        [(1, *error), (2, *miss), (3, *miss), (4, *error), (5, "hit", at(0), False)],
    )
    assert_rows(
        folder.read(result_store.RESULTS_TABLE).select("cache_key"),
        [(COUNT_KEY,), (EMPTY_KEY,)],
    )


def test_refresh_reports_oversized_key_and_stores_other_keys(
    spark, scores, folder, caplog
):
    refreshed_df = result_store.refresh(
        table(spark, "zone_requests", REQUESTS), scores, folder, at(0)
    )
    assert_rows(
        refreshed_df.select("cache_key", "action"),
        [(COUNT_KEY, "added"), (EMPTY_KEY, "added")],
    )
    assert_rows(
        folder.read(result_store.RESULTS_TABLE).select("cache_key"),
        [(COUNT_KEY,), (EMPTY_KEY,)],
    )
    assert_rows(folder.read(result_store.OVERSIZED_KEYS_TABLE), [(HUGE_KEY,)])
    assert HUGE_KEY in caplog.text


def test_stream_quarantines_oversized_request_and_resumes_after_restart(
    spark, land, folder, tmp_path
):
    (tmp_path / "requests").mkdir()
    precomputed_scores = ZoneScores.precomputed(*land)
    for batch_id, batch in enumerate(
        [REQUESTS[:2], [*REQUESTS, make_request(4, 0, "q9")]]
    ):
        pq.write_table(
            build_arrow_table("zone_requests", batch),
            tmp_path / "requests" / f"{batch_id}.parquet",
        )
        stream_df = stream_parquet(spark, str(tmp_path / "requests"), "zone_requests")
        request_streams.answer(
            stream_df, precomputed_scores, Sink(folder)
        ).awaitTermination()
    assert_rows(
        folder.read(answering.ANSWERS_TABLE).select(*ANSWER_COLUMNS),
        [*EXPECTED_ANSWERS, (4, "bad_query", False, None, None)],
    )
    unanswered_df = folder.read(answering.UNANSWERED_TABLE).select(
        "request_id", "bins", "status"
    )
    assert_rows(unanswered_df, [(1, MAX_INT32, "too_large"), (4, None, "bad_query")])


def corrupt_other_shards(folder, shards_to_keep):
    """Corrupt the files of every shard not in `shards_to_keep`, so that reading any of them fails."""
    other_files = [
        path
        for path in folder.rglob("shard=*/*.parquet")
        if int(path.parent.name[6:]) not in shards_to_keep
    ]
    assert other_files
    for path in other_files:
        path.write_bytes(b"x" * path.stat().st_size)


@pytest.mark.parametrize("asked_keys", [0, 3, 100])
def test_key_lookup_reads_only_matching_shards(
    spark, tmp_path, monkeypatch, asked_keys
):
    monkeypatch.setattr(shards, "scratch_folder", lambda *_: str(tmp_path / "table"))
    sharded_df = shards.materialize_sharded(spark.range(1000), "id", 8)
    key_rows = sharded_df.filter("shard IN (2, 5)").orderBy("id").take(asked_keys)
    corrupt_other_shards(tmp_path, {row.shard for row in key_rows})
    result_df = shards.rows_of_keys(
        sharded_df, table(spark, "id long, shard long", key_rows), "id"
    )
    assert_rows(result_df, [(row.id,) for row in key_rows])


def test_zone_store_queries_read_only_matching_shards_and_do_not_modify_store(
    spark, land, folder, tmp_path
):
    csv_path = tmp_path / "delivery.csv"
    store = TableFolder(spark, str(tmp_path / "store"))
    csv_path.write_text(
        "confidence,latitude,longitude,area_in_meters\n0.5,1,1,10\n0.75,0,0,\nn/a,0,0,5\n1,2,2,7\n"
    )
    zone_store.load(str(csv_path), land[1], store, shards=64)
    csv_path.write_text("")
    corrupt_other_shards(
        tmp_path / "store", {store.read("zones").filter("zone_id = 'A'").first().shard}
    )
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in (tmp_path / "store").rglob("*")
    }
    area_requests = [
        make_request(1, 0, "q2", confidence_min=0.5),
        make_request(2, 0, "q2", confidence_min=0.6),
    ]
    requests = [*area_requests, make_request(3, 0, "q5", bins=3)]
    result_df = answering.answer(
        table(spark, "zone_requests", requests), zone_store.scores(store), folder
    )
    expected = [
        (1, 2, 10, 10, None),
        (2, 1, 0, None, None),
        (3, None, None, None, [0, 1, 1]),
    ]
    assert_rows(
        result_df.select("request_id", "n", "total_area", "avg_area", "bucket_counts"),
        expected,
    )
    assert list(json.loads(zone_store.ask(store, "q5", "A", bins=MAX_INT32))) == [
        "error"
    ]
    assert {
        path: path.stat().st_mtime_ns for path in (tmp_path / "store").rglob("*")
    } == mtimes_before
