"""Tests for request validation, responses and the result store. All rows and malformed payloads are synthetic."""

import json
import math

import numpy as np
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from tests.builders import (
    NAN,
    at,
    build_buildings_df,
    get_physical_plan,
    make_request,
    settings,
    table,
    build_zones_df,
)
from tests.comparison import assert_rows, collect_sorted_rows
from zonemeter.jobs import result_store
from zonemeter.operators import answers, requests, serving, stored_results, traffic
from zonemeter.operators.scores import (
    MAX_BREAKPOINTS,
    ZoneScores,
    collect_standard_breakpoints,
)
from zonemeter.plans.joins import lookup, lookup_distinct

ZONE_A_AREA_KM2 = 1.24
COUNT_A_KEY = "count:A:conf=0.0"


@pytest.fixture(scope="module")
def zones(spark):
    return build_zones_df(
        spark, A=(0, 0.01, 0, 0.01), B=(0.01, 0.02, 0, 0.01), empty=(5, 6, 5, 6)
    )


@pytest.fixture(scope="module")
def buildings(spark):
    return build_buildings_df(
        spark,
        [
            (0.0, 0.0, 10.0, 0.6),
            (0.01, 0.0, None, 1.0),
            (0.0, 0.0, 7.0, NAN),
            (0.02, 0.0, 1.0, 1.5),
        ],
    )


@pytest.fixture(scope="module")
def scores(buildings, zones):
    return ZoneScores.of_buildings(buildings, zones)


def test_validation_reports_first_failure(spark, zones):
    cases = {
        make_request(1, 0, "q9", "Z9"): "bad_zone",
        make_request(2, 0, "Q1"): "bad_query",
        make_request(3, 0, "q4"): "missing_zone_b",
        make_request(4, 0, "q4", "A", "a"): "bad_zone",
        make_request(5, 0, "q5", bins=0): "bad_bins",
        make_request(6, 0, "q5"): "ok",
        make_request(7, 0, "q1", "A", "Z9", NAN, -1): "ok",
    }
    validated_df = requests.validate_requests(
        table(spark, "zone_requests", [*cases] * 2), zones
    )
    assert_rows(validated_df, [(row[0], status) for row, status in cases.items()])


def test_cache_keys_ignore_unused_parameters(spark):
    cases = {
        make_request(1, 0, "q1", "A", "B", None, 9): COUNT_A_KEY,
        make_request(2, 0, "q4", "B", "A", 70.0): "compare:density:B:A:conf=70.0",
        make_request(3, 0, "q4", "A", None, 0.25): "q4:A:conf=0.25",
        make_request(4, 0, "q5", " A", None, 0.5): "confidence_dist: A:bins=5",
        make_request(5, 0, "q2 ", "A", "B"): "q2 :A:conf=0.0",
    }
    assert_rows(
        requests.get_request_keys(table(spark, "zone_requests", cases)),
        [(row[0], key) for row, key in cases.items()],
    )


def test_response_fields_match_query_type(spark, scores):
    empty_zone = {"id": "empty", "densidad": 0}
    buckets = [
        {"bucket": 0, "min": 0, "max": 0.5, "count": 0},
        {"bucket": 1, "min": 0.5, "max": 1, "count": 2},
    ]
    cases = {
        make_request(1, 0, "q1", confidence_min=-5.0): {
            "confidence_min": -5,
            "resultado": 2,
        },
        make_request(2, 0, "q2"): {
            "confidence_min": 0,
            "avg_area": 10,
            "total_area": 10,
            "n": 2,
        },
        make_request(3, 0, "q2", confidence_min=1.0): {
            "confidence_min": 1,
            "avg_area": None,
            "total_area": 0,
            "n": 1,
        },
        make_request(4, 0, "q2", confidence_min=1.1): {
            "avg_area": 0,
            "total_area": 0,
            "n": 0,
        },
        make_request(5, 0, "q3"): {
            "confidence_min": 0,
            "densidad_por_km2": 1.61,
            "area_km2": ZONE_A_AREA_KM2,
            "n_edificios": 2,
        },
        make_request(6, 0, "q5", bins=2): {"bins": 2, "distribucion": buckets},
        make_request(7, 0, "q5", "empty"): {"distribucion": []},
    }
    expected = [
        {"zona": row[4], "consulta": row[3], **fields} for row, fields in cases.items()
    ]
    expected.append(
        {
            "consulta": "q4",
            "confidence_min": 2,
            "zone_a": empty_zone | {"id": "A"},
            "zone_b": empty_zone,
            "winner": "empty",
        }
    )
    requests_df = table(
        spark, "zone_requests", [*cases, make_request(8, 0, "q4", "A", "empty", 2.0)]
    )
    actual = [
        json.loads(row.payload)
        for row in answers.encode_responses(requests_df, scores).collect()
    ]
    assert len(actual) == len(expected)
    assert [response for response in expected if response not in actual] == []


def test_comparisons_use_unrounded_densities_and_nan_threshold_matches_nothing(
    spark, scores
):
    rows = [
        make_request(1, 0, "q4", "B", "A"),
        make_request(2, confidence_min=NAN),
        make_request(3, 0, "count"),
        make_request(4),
    ]
    assert_rows(
        answers.answer_requests(table(spark, "zone_requests", rows * 2), scores).drop(
            "total_area", "avg_area"
        ),
        [
            (1, "ok", True, None, 1.61, 1.61, "B", None),
            (2, "ok", True, 0, None, None, None, None),
            (3, "bad_query", False, None, None, None, None, None),
            (4, "ok", True, 2, None, None, None, None),
        ],
    )


@pytest.mark.parametrize("bins", [7, MAX_BREAKPOINTS + 1])
def test_aggregating_scores_between_breakpoints_preserves_counts(spark, zones, bins):
    values = [step / 200 for step in range(-20, 221)] + [
        -math.inf,
        math.inf,
        -0.0,
        3 * 0.2,
        math.nextafter(1, 2),
    ]
    buildings_df = build_buildings_df(
        spark, [(0.0, 0.0, 1.0, value) for value in (*values, NAN, None)]
    )
    thresholds = list(
        enumerate([-math.inf, -0.05, 0.0, 0.6, 0.6001, 1.0, math.inf, NAN])
    )
    histograms = list(enumerate([5, bins], 100))
    rows = [
        make_request(request_id, confidence_min=threshold)
        for request_id, threshold in thresholds
    ]
    rows += [
        make_request(request_id, 0, "q5", bins=num_bins)
        for request_id, num_bins in histograms
    ]
    answers_df = answers.answer_requests(
        table(spark, "zone_requests", rows),
        ZoneScores.of_buildings(buildings_df, zones),
    )
    expected = {
        request_id: sum(value >= threshold for value in values)
        for request_id, threshold in thresholds
    }
    expected |= {
        request_id: np.histogram(values, num_bins, (0, 1))[0].tolist()
        for request_id, num_bins in histograms
    }
    assert {
        row.request_id: row.bucket_counts or row.n for row in answers_df.collect()
    } == expected


def test_standard_breakpoints_are_collected_and_preserve_counts(spark, zones):
    values = [step / 300 for step in range(-20, 321)]
    thresholds = [-0.05, 0.07, 0.6, 0.6001, 70.0, NAN]
    rows = [
        make_request(request_id, confidence_min=threshold)
        for request_id, threshold in enumerate(thresholds)
    ]
    requests_df = table(
        spark,
        "zone_requests",
        rows + [make_request(bins, 0, "q5", bins=bins) for bins in (-3, 7, 10)],
    )
    assert (
        len(json.loads(requests_df.agg(collect_standard_breakpoints()).first()[0])) == 8
    )
    assert (
        table(spark, "zone_requests", [make_request(1, confidence_min=1 / 3)])
        .agg(collect_standard_breakpoints())
        .first()[0]
        is None
    )
    scores = ZoneScores.of_buildings(
        build_buildings_df(spark, [(0.0, 0.0, 1.0, value) for value in values]), zones
    )
    expected = {
        request_id: sum(value >= threshold for value in values)
        for request_id, threshold in enumerate(thresholds)
    }
    expected |= {
        bins: np.histogram(values, bins, (0, 1))[0].tolist() for bins in (7, 10)
    } | {-3: None}
    actual = answers.answer_requests(requests_df, scores).collect()
    assert {row.request_id: row.bucket_counts or row.n for row in actual} == expected


def test_zone_totals_have_one_row_per_breakpoint_interval(spark, zones):
    buildings_df = build_buildings_df(
        spark, [(0.01, 0.0, 1.0, step / 1000) for step in range(1000)]
    )
    rows = [("A", 0.25, None), ("A", 0.9, None), ("B", None, 5000)]
    queries_df = table(spark, "zone_id string, confidence_min double, bins int", rows)
    requested_scores = ZoneScores.of_buildings(buildings_df, zones).about(
        queries_df, are_questions=True
    )
    assert_rows(
        requested_scores.totals.select("zone_id", "n"),
        [("A", 250), ("A", 650), ("A", 100), *[("B", 1)] * 1000],
    )


def test_duplicates_do_not_extend_ttl(spark):
    rows = [
        make_request(request_id, seconds)
        for request_id, seconds in enumerate([0, 40, 80, 130, 140, 140])
    ]
    marked_df = traffic.mark_duplicates_within_ttl(
        table(spark, "zone_requests", rows * 2)
    ).select("request_id", "kept_request_id")
    assert_rows(marked_df, enumerate([0, 0, 2, 2, 4, 4]))


def test_serving_reuses_cached_results_stores_misses_and_logs_events(
    spark, scores, folder
):
    stored_df = table(
        spark,
        "stored_results",
        [(COUNT_A_KEY, "old", at(-30)), ("unasked", "other", at(-500))],
    )
    rows = [
        make_request(1, 29),
        make_request(2, 30),
        make_request(3, 30),
        make_request(4, 90),
        make_request(5, 0, "count"),
        make_request(6, 0, zone_a="Z9"),
    ]
    requests_df = table(spark, "zone_requests", rows * 2)
    for _ in range(2):
        responses_df = result_store.serve(
            requests_df, scores, folder, stored=stored_df, run_id="monday/1"
        )
    fresh_payload = '{"zona":"A","consulta":"q1","confidence_min":0.0,"resultado":2}'
    expected = [
        (1, "hit", at(-30), "old"),
        (2, "miss", at(30), fresh_payload),
        (3, "hit", at(30), fresh_payload),
        (4, "miss", at(90), fresh_payload),
        (5, "error", None, '{"error":"Consulta no válida"}'),
        (6, "error", None, '{"error":"Zona no válida"}'),
    ]
    assert_rows(
        responses_df.select("request_id", "outcome", "computed_at", "payload"), expected
    )
    assert_rows(
        folder.read("results"),
        [(COUNT_A_KEY, fresh_payload, at(90), 2), ("unasked", "other", at(-500), None)],
    )
    assert_rows(folder.lines().select("evento"), [(row[1],) for row in expected])


def test_validation_avoids_shuffle_unless_many_zones_are_unknown(
    spark, zones, monkeypatch
):
    zone_pairs = [
        ("A", "B"),
        (None, "B"),
        ("A", None),
        ("A", "Z9"),
        ("", "A"),
        ("broken", "A"),
    ]
    requests_df = table(
        spark,
        "zone_requests",
        [make_request(n, 0, "q4", *pair) for n, pair in enumerate(zone_pairs)] * 2,
    )
    # Inject a synthetic zone ID that is not valid UTF-8.
    requests_df = requests_df.withColumn(
        "zone_a", expr("if(zone_a = 'broken', string(X'41FF'), zone_a)")
    )
    expected = [
        *enumerate(
            ["ok", "bad_zone", "missing_zone_b", "bad_zone", "bad_zone", "bad_zone"]
        )
    ] * 2
    for limit, expect_exchange in ((3, False), (2, True)):
        monkeypatch.setattr(requests, "NAMED_ZONES", limit)
        validated_df = requests.with_status(requests_df, zones).select(
            "request_id", "status"
        )
        assert ("Exchange" in get_physical_plan(validated_df)) == expect_exchange
        assert_rows(validated_df, expected)


def test_validation_handles_empty_tables_and_duplicate_zones(spark, zones):
    requests_df = table(spark, "zone_requests", [make_request(1)])
    assert requests.with_status(requests_df.limit(0), zones).isEmpty()
    assert_rows(
        requests.with_status(requests_df, zones.limit(0)).select("status"),
        [("bad_zone",)],
    )
    assert_rows(
        requests.with_status(requests_df, zones.union(zones)).select("status"),
        [("ok",)] * 2,
    )


def test_only_candidate_hits_are_joined_with_stored_results(spark, scores, monkeypatch):
    stored_df = table(
        spark,
        "stored_results",
        [(COUNT_A_KEY, "old", at(-30)), ("area:A:conf=0.0", "expired", at(-500))],
    )
    rows = [
        make_request(1, 29),
        make_request(2, 0, "q2"),
        *(make_request(request_id, 30) for request_id in range(3, 20)),
    ]
    lookup_row_counts = []

    def lookup_spy(keyed_df, *args):
        lookup_row_counts.append(keyed_df.count())
        return lookup(keyed_df, *args)

    monkeypatch.setattr(serving, "lookup", lookup_spy)
    result = serving.serve_requests(
        table(spark, "zone_requests", rows * 2), stored_df, scores
    )
    assert lookup_row_counts == [2]
    assert_rows(result.stored.select("payload"), [("old",)])
    assert_rows(
        result.responses().groupBy("outcome").count(), [("hit", 17), ("miss", 2)]
    )


def test_serving_handles_edge_case_keys_and_deduplicates_requests(spark, scores):
    stored_df = table(
        spark,
        "stored_results",
        [(None, "no key", at(-90)), (COUNT_A_KEY, "no time", None)],
    )
    threshold_rows = [
        make_request(request_id, confidence_min=value)
        for request_id, value in enumerate([None, 0.0, NAN])
    ]
    requests_df = table(
        spark,
        "zone_requests",
        [
            *threshold_rows,
            make_request(3, confidence_min=-0.0),
            make_request(4, zone_a=None),
        ]
        * 2,
    )
    responses_df = serving.serve_requests(requests_df, stored_df, scores).responses()
    expected = [
        (0, "miss", COUNT_A_KEY, 2),
        (1, "hit", COUNT_A_KEY, 2),
        (2, "miss", "count:A:conf=NaN", 0),
    ]
    expected += [(3, "hit", COUNT_A_KEY, 2), (4, "error", "count:conf=0.0", None)]
    assert_rows(
        responses_df.select("request_id", "outcome", "cache_key", "n"), expected
    )


def test_request_deduplication_and_answer_join_share_one_shuffle(spark, scores):
    edge_cases = [
        make_request(None),
        make_request(2, confidence_min=-0.0),
        make_request(2, confidence_min=NAN),
        make_request(3, zone_a=None),
    ]
    requests_df = table(
        spark, "zone_requests", [make_request(1, confidence_min=0.7), *edge_cases] * 2
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        answers_df = answers.answer_requests(requests_df, scores)
        requests_plan, _, answers_plan = get_physical_plan(answers_df).partition(
            "\n      +- Sort [question"
        )
        assert answers_plan and requests_plan.count("Exchange") == 1
        expected = [
            (1, "ok", 1),
            (None, "ok", 2),
            (2, "ok", 2),
            (2, "ok", 0),
            (3, "bad_zone", None),
        ]
        assert_rows(answers_df.select("request_id", "status", "n"), expected)
    assert answers.answer_requests(requests_df.limit(0), scores).isEmpty()


def test_lookup_distinct_spreads_hot_key_across_partitions_and_removes_duplicates(
    spark,
):
    hot_key_df = spark.range(4000).selectExpr("id div 2 AS id", "0L AS question")
    duplicates_df = spark.range(4000).selectExpr("-1L AS id", "1L AS question")
    input_df = hot_key_df.union(duplicates_df).union(
        spark.range(40).selectExpr("id", "nullif(id % 10, 9) AS question")
    )
    answers_df = spark.range(8).selectExpr("id AS question", "id * 10 AS answer")
    shuffle_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        joined_df = lookup_distinct(
            input_df, answers_df, "question", input_df.groupBy("question").count()
        )
        assert_rows(
            joined_df,
            collect_sorted_rows(
                lookup(input_df.distinct(), answers_df, ["question"], "left")
            ),
        )
        rows_with_partition = joined_df.withColumn(
            "task", spark_partition_id()
        ).collect()
    assert len({row.task for row in rows_with_partition if row.question == 0}) > 1


def test_histogram_cost_scales_with_non_empty_buckets(spark, scores):
    rows = [
        make_request(1, 0, "q5", "empty", bins=2**31 - 1),
        make_request(2, 0, "q5", "A", bins=2_000_000),
    ]
    answers_df = answers.answer_requests(table(spark, "zone_requests", rows), scores)
    select_exprs = (
        "size(bucket_counts) size",
        "get(bucket_counts, 1200000) middle",
        "get(bucket_counts, 1999999) last",
    )
    assert_rows(
        answers_df.selectExpr(*select_exprs), [(0, None, None), (2_000_000, 1, 1)]
    )


def test_refresh_computes_only_stale_or_missing_results_and_is_idempotent(
    spark, scores, folder
):
    stored_rows = [
        (COUNT_A_KEY, "stale", at(-60)),
        ("area:A:conf=0.0", "live", at(-59)),
        ("x", "live", at(0)),
        ("y", "stale", at(-61)),
    ]
    requests_df = table(
        spark, "zone_requests", [make_request(i, 0, f"q{i}") for i in range(1, 7)]
    )
    first_run_df = result_store.refresh(
        requests_df,
        scores,
        folder,
        at(0),
        stored=table(spark, "stored_results", stored_rows),
    )
    computed_rows = [
        (COUNT_A_KEY, "refreshed", 2),
        ("density:A:conf=0.0", "added", 2),
        ("confidence_dist:A:bins=5", "added", 2),
    ]
    assert_rows(
        first_run_df.select("cache_key", "action", "n"),
        [*computed_rows, ("area:A:conf=0.0", "kept", None), ("x", "kept", None)],
    )
    assert_rows(
        result_store.refresh(requests_df, scores, folder, at(0)),
        [(*row, "kept") for row in collect_sorted_rows(first_run_df.drop("action"))],
    )


def test_new_buildings_invalidate_only_affected_results(
    spark, buildings, zones, folder
):
    affected_counts = {
        COUNT_A_KEY: 2,
        "compare:density:A:B:conf=0.0": 3,
        "compare:density:A:A:conf=0.7": 1,
    }
    affected_counts |= {
        "compare:density:Z9:B:conf=0.0": 2,
        "confidence_dist:B:bins=0": 1,
    }
    unaffected_keys = [
        "count:A:conf=1.1",
        "count:empty:conf=0.0",
        "count:a:conf=0.0",
        "q1:A:conf=0.0",
    ]
    stored_df = table(
        spark,
        "stored_results",
        [(key, "{}", at(0)) for key in [*affected_counts, *unaffected_keys]],
    )
    assert_rows(
        result_store.invalidate(buildings, zones, folder, stored_df),
        affected_counts.items(),
    )
    assert_rows(folder.read("results"), [(key, "{}", at(0)) for key in unaffected_keys])


def test_expire_keeps_unexpired_results_and_counts_bytes(spark, folder):
    stored_rows = [(COUNT_A_KEY, "ñ", at(-59.999999)), ("odd", "ñ", at(-60))]
    report_df = result_store.expire(
        folder, at(0), stored=table(spark, "stored_results", stored_rows)
    )
    assert_rows(report_df, [("q1", 1, 0, 18, 0), ("other", 0, 1, 0, 5)])
    assert_rows(folder.read("results"), stored_rows[:1])


def test_stored_payloads_are_validated_strictly(spark):
    status_by_payload = {
        ' {"consulta": "q1", "error": null} ': "ok",
        '{"consulta": "q2"}': "misfiled",
        '{"Consulta": "q1"}': "misfiled",
        '{"consulta": "q1", "error": 0}': "error",
        **dict.fromkeys(
            [
                '{"consulta": "q1"',
                '{"consulta": "q1"} x',
                "{},{}",
                "{'a': 1}",
                "[{}]",
                "null",
                "",
            ],
            "unreadable",
        ),
    }
    stored_rows = [
        (f"count:{i}:conf=0.0", payload, at(0))
        for i, payload in enumerate(status_by_payload)
    ]
    decoded_df = stored_results.decode_results(
        table(spark, "stored_results", stored_rows)
    )
    assert_rows(
        decoded_df.select("cache_key", "status"),
        [(key, status_by_payload[payload]) for key, payload, _ in stored_rows],
    )


def test_mistyped_fields_decode_as_null(spark):
    mistyped_payload = {
        "zona": 1,
        "resultado": "5",
        "n": 2.5,
        "n_edificios": 7,
        "avg_area": True,
        "zone_a": [],
        "distribucion": {},
    }
    partially_valid_payload = {
        "avg_area": 3,
        "zone_a": {"id": 1, "densidad": 2},
        "distribucion": [{"bucket": 0, "min": "0", "count": 4}],
    }
    stored_df = table(
        spark,
        "stored_results",
        [
            ("a", json.dumps(mistyped_payload), at(0)),
            ("b", json.dumps(partially_valid_payload), at(0)),
        ],
    )
    assert_rows(
        stored_results.decode_results(stored_df).select(
            "zona", "n", "avg_area", "zone_a", "distribucion"
        ),
        [
            (None, 7, None, None, None),
            (None, None, 3.0, (None, 2.0), [(0, None, None, 4)]),
        ],
    )
