"""Tests that validate models against holdout data, brute-force fits and injected effects."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests.builders import (
    RUN,
    at,
    build_buildings_df,
    make_log_line,
    build_event_log_df,
    make_request,
    table,
    build_zones_df,
)
from tests.comparison import assert_matches_sql, assert_rows, collect_sorted_rows
from zonemeter.jobs import training
from zonemeter.models import (
    hit_probability,
    latency_regimes,
    miss_latency,
    request_volume,
    traffic_skew,
    zone_types,
)
from zonemeter.operators.sketches import find_hot_keys
from zonemeter.queries import with_shared_ctes
from zonemeter.queries.logs import HOLDOUT_START
from zonemeter.queries.requests import LAST_DAY
from zonemeter.sources.tables import read_table, read_tables


def test_hit_probability_model_outperforms_base_rate(spark, data_dir, folder):
    log_df = read_table(spark, data_dir, "event_log")
    predictions_df = training.train_hit_probability(log_df, HOLDOUT_START, folder)
    expected_sql = "SELECT line_id, outcome = 'HIT' AS is_hit FROM answered WHERE ts >= '2025-03-08'"
    assert_matches_sql(
        predictions_df.drop("p_hit"), data_dir, with_shared_ctes(expected_sql)
    )
    _, is_hit, p_hit = np.array(collect_sorted_rows(predictions_df)).T
    _, log_loss, baseline = folder.read(training.EVALUATION_TABLE).first()
    assert log_loss == pytest.approx(-np.log(np.where(is_hit, p_hit, 1 - p_hit)).mean())
    assert log_loss < 0.75 * baseline

    # Check for target leakage: the saved model must give the same predictions with outcomes and latencies masked.
    masked_df = hit_probability.examples(
        log_df.withColumns({"evento": lit("miss"), "t_res": lit("")})
    )
    rescored_df = hit_probability.predict(
        folder.load_model(training.MODEL_DIR), masked_df
    ).join(predictions_df, "line_id", "left_semi")
    assert_rows(
        rescored_df.drop("is_hit"), collect_sorted_rows(predictions_df.drop("is_hit"))
    )


def test_miss_latency_model_outperforms_median_baseline(spark, data_dir, folder):
    tables = read_tables(spark, data_dir, "event_log", "buildings", "zones")
    predictions_df = training.train_miss_latency(*tables, HOLDOUT_START, folder)
    expected_sql = """
        SELECT line_id, n_buildings, latency
        FROM log_events JOIN well_formed_keys USING (cache_key) JOIN zone_sizes ON zone_id = zone_a
        WHERE outcome = 'MISS' AND latency > 0 AND ts >= '2025-03-08'"""
    assert_matches_sql(
        predictions_df.select("line_id", "n_buildings", "latency"),
        data_dir,
        with_shared_ctes(expected_sql),
    )
    _, error, baseline = folder.read(training.EVALUATION_TABLE).first()
    assert error < 0.7 * baseline
    rescored_df = miss_latency.predict(
        folder.load_model(training.MODEL_DIR), predictions_df.drop("predicted")
    )
    assert_rows(rescored_df, collect_sorted_rows(predictions_df))


def test_training_raises_without_data_before_holdout(spark, folder):
    with pytest.raises(ValueError, match="nothing to learn"):
        training.train_hit_probability(
            build_event_log_df(spark, [make_log_line(5, "hit")]), at(0), folder
        )


def test_zone_clusters_have_no_higher_inertia_than_density_quartiles(
    spark, data_dir, folder
):
    clustered_df = training.train_zone_types(
        *read_tables(spark, data_dir, "buildings", "zones"), folder
    )
    expected_sql = """
        SELECT zone_id, ln(count(*) / km2) AS log_density, avg(ln(area)) AS log_area, avg(confidence) AS mean_confidence
        FROM members JOIN boxes USING (zone_id) WHERE km2 > 0 AND area > 0 AND confidence BETWEEN 0 AND 1
        GROUP BY zone_id, km2"""
    assert_matches_sql(
        clustered_df.drop("cluster"), data_dir, with_shared_ctes(expected_sql)
    )
    rows = collect_sorted_rows(clustered_df)
    features, clusters = np.array([row[1:4] for row in rows]), np.array(
        [row[4] for row in rows]
    )
    features = features / features.std(axis=0)

    def compute_squared_distances(labels):
        return np.array(
            [
                ((features - features[labels == label].mean(axis=0)) ** 2).sum(axis=1)
                for label in range(4)
            ]
        )

    quartiles = np.searchsorted(
        np.quantile(features[:, 0], [0.25, 0.5, 0.75]), features[:, 0]
    )
    assert (
        compute_squared_distances(clusters).argmin(axis=0) == clusters
    ).mean() >= 0.95
    assert (
        clusters.choose(compute_squared_distances(clusters)).sum()
        <= quartiles.choose(compute_squared_distances(quartiles)).sum()
    )
    assert_rows(
        zone_types.assign_types(
            folder.load_model(training.MODEL_DIR), clustered_df.drop("cluster")
        ),
        rows,
    )


@pytest.mark.parametrize("n_buildings", [0, 1])
def test_zone_clustering_handles_fewer_zones_than_clusters(spark, folder, n_buildings):
    buildings_df = build_buildings_df(spark, [(0.5, 0.5, 10.0, 0.9)] * n_buildings)
    clustered_df = training.train_zone_types(
        buildings_df, build_zones_df(spark, A=(0, 1, 0, 1)), folder
    )
    assert_rows(clustered_df.select("cluster"), [(0,)] * n_buildings)


def test_forecast_error_is_within_tolerance_of_hourly_mean_baseline(
    spark, data_dir, folder
):
    forecast_df = training.forecast_volume(
        read_table(spark, data_dir, "zone_requests"), LAST_DAY, folder
    )
    expected_sql = """
        SELECT query_type, TIMESTAMP '2025-03-09' + to_hours(hour(ts)) AS hour_start,
            count(*) FILTER (ts::DATE = '2025-03-09') AS actual, count(*) FILTER (ts < '2025-03-09') / 6 AS baseline
        FROM requests WHERE query_type SIMILAR TO 'q[1-5]' AND ts::DATE BETWEEN '2025-03-03' AND '2025-03-09'
        GROUP BY ALL"""
    assert forecast_df.filter("predicted >= 0").count() == 120
    assert_matches_sql(
        forecast_df.filter("actual + baseline > 0").drop("predicted"),
        data_dir,
        with_shared_ctes(expected_sql),
    )
    error, baseline = folder.read(training.EVALUATION_TABLE).first()
    assert error <= 1.1 * baseline


def make_office_hours_requests(days):
    rng = np.random.default_rng(3)
    hours = [
        hour
        for hour in range(24 * days)
        for _ in range(rng.poisson(600 if 9 <= hour % 24 < 17 else 30))
    ]
    return [
        make_request(request_id, 3600 * hour, f"q{1 + request_id % 2}")
        for request_id, hour in enumerate(hours)
    ]


def test_forecast_does_not_oversmooth_daily_step_changes(spark):
    forecast_df = request_volume.forecast(
        table(spark, "zone_requests", make_office_hours_requests(7)), at(6 * 86400)
    )
    error, baseline = request_volume.evaluate(forecast_df).first()
    assert error <= 1.1 * baseline


def test_ten_day_old_requests_affect_forecast_but_not_baseline(spark):
    requests_df = table(
        spark,
        "zone_requests",
        [make_request(request_id, 7200) for request_id in range(4)],
    )
    forecast_df = request_volume.forecast(requests_df, at(10 * 86400)).filter(
        "predicted + baseline > 0"
    )
    assert_rows(forecast_df, [("q1", at(10 * 86400 + 7200), 0, 4.0, 0.0)])


def estimate_mle_exponent(counts):
    log_ranks = np.log(np.arange(1, len(counts) + 1))
    low = 0.0
    high = 10.0
    observed = np.average(log_ranks, weights=sorted(counts, reverse=True))
    for _ in range(60):
        middle = (low + high) / 2
        is_too_flat = (
            np.average(log_ranks, weights=np.exp(-middle * log_ranks)) > observed
        )
        low, high = (middle, high) if is_too_flat else (low, middle)
    return low


def test_zipf_exponents_match_brute_force_mle(spark):
    counts_by_run = {
        "few_a_a": [57, 20, 11, 7, 5],
        "many_a_a": [1 + 900 // rank for rank in range(1, 4000)],
        "steep_a_a": [3000, 1],
        "even_a_a": [4, 4, 4],
        "single_a_a": [3],
    }
    lines = [
        make_log_line(0, None, f"count:Z{zone}:conf=0.0", file_name=f"{name}.csv")
        for name, counts in counts_by_run.items()
        for zone, count in enumerate(counts)
        for _ in range(count)
    ]
    exponents = {
        name: estimate_mle_exponent(counts) for name, counts in counts_by_run.items()
    } | {
        "even_a_a": 0.0,
        "single_a_a": None,
    }
    assert_rows(
        traffic_skew.fit_zipf(
            build_event_log_df(spark, [*lines, make_log_line(0, "hit", "malformed")])
        ),
        [
            (name, sum(counts), len(counts), exponents[name])
            for name, counts in counts_by_run.items()
        ],
    )


def test_latency_regimes_detect_injected_slowdown_and_ignore_cache_warmup(spark):
    rng = np.random.default_rng(8)
    lines = [make_log_line(0, "hit", file_name="one_line_run.csv")]
    for name, factor in {RUN: 3, "calm_lru_10mb": 1}.items():
        for seconds in (np.arange(2000) / 10).tolist():
            evento, base_latency = (
                ("hit", 0.0004) if rng.random() < seconds / 200 else ("miss", 0.008)
            )
            latency = (
                base_latency
                * rng.lognormal(0, 0.5)
                * (factor if 80 <= seconds < 110 else 1)
            )
            lines.append(
                make_log_line(
                    seconds, evento, t_res=str(latency), file_name=f"{name}.csv"
                )
            )
    regimes_df = latency_regimes.latency_regimes(build_event_log_df(spark, lines))
    expected = [
        (RUN, 1, at(0), 800, False),
        (RUN, 2, at(80), 300, True),
        (RUN, 3, at(110), 900, False),
    ]
    expected += [
        ("calm_lru_10mb", 1, at(0), 2000, False),
        ("one_line_run", 1, at(0), 1, False),
    ]
    assert_rows(
        regimes_df.select("experiment", "regime", "started_at", "n_events", "is_slow"),
        expected,
    )
    assert regimes_df.filter("is_slow").first().slowdown == pytest.approx(3, rel=0.15)


def test_latency_regimes_flag_sustained_slowdowns_and_brief_stalls_but_not_outliers(
    spark,
):
    rng = np.random.default_rng(9)
    slow_spans = {"mostly": (0, 120, 3), "wholly": (0, 200, 3), "stall": (50, 55, 40)}
    slow_spans |= {"calm": (0, 0, 1), "blip": (50, 50.5, 1e4)}
    lines = [
        make_log_line(
            seconds,
            "hit",
            "k",
            str(rng.lognormal(-8, 0.4) * factor ** (start <= seconds < end)),
            f"{name}_a_b.csv",
        )
        for name, (start, end, factor) in slow_spans.items()
        for seconds in (np.arange(400) / 2).tolist()
    ]
    slow_df = latency_regimes.latency_regimes(build_event_log_df(spark, lines)).filter(
        "is_slow"
    )
    assert_rows(
        slow_df.select("experiment", "n_events"),
        [("mostly_a_b", 240), ("wholly_a_b", 400), ("stall_a_b", 10)],
    )


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key = (
        when(col("id") % 1000 < 3, col("id") % 1000).otherwise(col("id")).cast("string")
    )
    log_df = spark.range(200_000, numPartitions=4).select(
        key.alias("cache_key"), lit("miss").alias("evento")
    )
    hot_keys = collect_sorted_rows(find_hot_keys(log_df))
    assert [row[0] for row in hot_keys] == ["0", "1", "2"]
    assert all(200 <= row[1] < 250 for row in hot_keys)
    assert_rows(find_hot_keys(log_df.filter("cache_key = 'none'")), [])
