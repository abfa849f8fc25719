"""Check every standard query against its reference SQL or, for non-deterministic results, against its error bounds."""

import json
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.builders import get_physical_plan
from tests.comparison import assert_matches_sql, plain, collect_sorted_rows, run_sql
from zonemeter.queries import (
    discover_queries,
    logs,
    get_reference_sql,
    requests,
    with_shared_ctes,
)

QUERIES = discover_queries()


def collect_sql_rows(data_dir, sql):
    return [plain(row) for row in run_sql(data_dir, with_shared_ctes(sql)).to_pylist()]


@pytest.fixture
def kept_plans(spark, monkeypatch):
    """Capture the physical plan of every checkpointed or written DataFrame, since the final plan omits these steps."""
    dataframe_cls, plans = type(spark.range(0)), []

    def capture_plan(method):
        def wrapper(df):
            plans.append(df._jdf.queryExecution().sparkPlan().toString())
            return method(df)

        return wrapper

    monkeypatch.setattr(
        dataframe_cls, "checkpoint", capture_plan(dataframe_cls.checkpoint)
    )
    monkeypatch.setattr(
        dataframe_cls, "write", property(capture_plan(dataframe_cls.write.fget))
    )
    return plans


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(spark, data_dir, name, kept_plans):
    result_df = QUERIES[name](spark, data_dir)
    plans = "".join([*kept_plans, get_physical_plan(result_df)])
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if operator in plans
    ]
    assert_matches_sql(result_df, data_dir, get_reference_sql(name))


def test_upstream_plans_of_written_result_are_captured(
    spark, small_data_dir, kept_plans
):
    requests.answer_requests(spark, small_data_dir)
    assert [plan for plan in kept_plans if "BroadcastHashJoin [_cell" in plan]


def test_regimes_cover_every_measured_event(spark, data_dir):
    regimes_df = logs.latency_regime_changes(spark, data_dir)
    sql = "SELECT experiment, count(*) AS n FROM answered WHERE latency > 0 AND ts IS NOT NULL GROUP BY ALL"
    totals_df = regimes_df.groupBy("experiment").sum("n_events").toDF("experiment", "n")
    assert_matches_sql(totals_df, data_dir, with_shared_ctes(sql))
    slow_fraction = regimes_df.selectExpr("avg(int(is_slow))").first()[0]
    assert (
        0 < slow_fraction < 0.3
    ), "traffic that asks for large zones is not a slow host"


def test_skew_fit_is_steeper_for_zipf_than_uniform_traffic(spark, data_dir):
    fits = [
        row
        for row in collect_sorted_rows(logs.traffic_skew_fit(spark, data_dir))
        if row[-1] is not None
    ]
    zipf, uniform = (
        np.median([row[-1] for row in fits if row[0].startswith(name)])
        for name in ("zipf", "uniform")
    )
    assert zipf > uniform + 0.2


def test_refreshed_results(spark, data_dir):
    refreshed_df = requests.refresh_results(spark, data_dir)
    sql = """
        SELECT cache_key, if(live, 'kept', if(live IS NULL, 'added', 'refreshed')) AS action,
            if(live, computed_at, TIMESTAMPTZ '2025-03-03') AS computed_at, if(live, NULL, n) AS n
        FROM (SELECT *, computed_at > TIMESTAMPTZ '2025-03-02 23:59:00' AS live FROM stored_results)
        FULL JOIN answers USING (cache_key) WHERE live OR n IS NOT NULL"""
    assert_matches_sql(refreshed_df.drop("payload"), data_dir, with_shared_ctes(sql))
    stored_payloads = dict(
        collect_sql_rows(data_dir, "SELECT cache_key, payload FROM stored_results")
    )
    for row in refreshed_df.collect():
        if row.action == "kept":
            assert row.payload == stored_payloads[row.cache_key]
        else:
            assert json.loads(row.payload).get("resultado", row.n) == row.n


def test_nested_responses(spark, data_dir):
    encoded_df = requests.encode_nested_responses(spark, data_dir)
    flattened_df = encoded_df.selectExpr(
        "cache_key",
        "zone_a.densidad density_a",
        "zone_b.densidad density_b",
        "winner",
        "distribucion.count bucket_counts",
    )
    sql = f"SELECT {', '.join(flattened_df.columns)} FROM answers WHERE query_type IN ('q4', 'q5')"
    assert_matches_sql(flattened_df, data_dir, with_shared_ctes(sql))
    for row in encoded_df.toArrow().to_pylist():
        response = json.loads(row["payload"])
        assert all(
            response.get(field) == row[field]
            for field in ("zone_a", "zone_b", "winner", "distribucion")
        )


def test_approx_percentiles_are_within_rank_error_bounds(spark, data_dir):
    sql = "SELECT experiment, outcome, list_sort(list(latency)) FROM answered WHERE latency NOT NULL GROUP BY ALL"
    samples = {row[:2]: row[2] for row in collect_sql_rows(data_dir, sql)}
    actual_rows = collect_sorted_rows(logs.approx_latency_percentiles(spark, data_dir))
    assert {row[:2]: row[2] for row in actual_rows} == {
        group: len(values) for group, values in samples.items()
    }
    for experiment, outcome, n, *estimates in actual_rows:
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            low, high = (
                np.clip(
                    [
                        math.floor((quantile - 0.002) * n),
                        math.ceil((quantile + 0.002) * n) + 1,
                    ],
                    1,
                    n,
                )
                - 1
            )
            assert (
                samples[experiment, outcome][low]
                <= estimate
                <= samples[experiment, outcome][high]
            )


def test_approx_distinct_keys_are_within_five_percent(spark, data_dir):
    sql = """
        SELECT scope, name, count(*), count(DISTINCT cache_key) FROM (
            SELECT cache_key, unnest(['experiment', 'distribution', 'all']) AS scope,
                unnest([experiment, distribution, 'all']) AS name
            FROM runs WHERE cache_key <> ''
        ) GROUP BY ALL"""
    exact_rows = sorted(collect_sql_rows(data_dir, sql))
    for actual, expected in zip(
        collect_sorted_rows(logs.approx_distinct_keys(spark, data_dir)),
        exact_rows,
        strict=True,
    ):
        assert actual == (*expected[:3], pytest.approx(expected[3], rel=0.05, abs=2))


def test_approx_hot_keys_are_complete_and_within_error_bound(spark, data_dir):
    sql = "SELECT cache_key FROM log_events WHERE outcome = 'MISS' AND cache_key <> ''"
    miss_counts = Counter(key for (key,) in collect_sql_rows(data_dir, sql))
    actual_rows = collect_sorted_rows(logs.approx_hot_keys(spark, data_dir))
    error_bound = miss_counts.total() / 2000
    assert {row[0] for row in actual_rows} >= {
        key for key, count in miss_counts.items() if count >= 2 * error_bound
    }
    for key, estimate, total in actual_rows:
        assert total == miss_counts.total()
        assert abs(estimate - miss_counts[key]) <= error_bound <= miss_counts[key]


def test_approx_threshold_counts_are_within_one_percent_and_non_increasing(
    spark, data_dir
):
    sql = """
        SELECT zone_a, confidence_min, (SELECT count(confidence) FROM members WHERE zone_id = zone_a), n
        FROM answers WHERE query_type = 'q1'"""
    exact_rows = sorted(collect_sql_rows(data_dir, sql))
    counts_by_zone = defaultdict(list)
    for actual, expected in zip(
        collect_sorted_rows(requests.approx_threshold_counts(spark, data_dir)),
        exact_rows,
        strict=True,
    ):
        assert actual == (
            *expected[:3],
            pytest.approx(expected[3], abs=1 + expected[2] / 100),
        )
        counts_by_zone[actual[0]].append(actual[3])
    assert all(
        counts == sorted(counts, reverse=True) for counts in counts_by_zone.values()
    )
