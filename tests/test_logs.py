"""Edge-case tests for log and message operators. All malformed lines and message bodies are synthetic."""

import json

import pytest
from pyspark.sql.functions import concat, lit

from tests.builders import RUN, at, make_log_line, build_event_log_df, table
from tests.comparison import assert_rows, collect_sorted_rows
from zonemeter.operators import (
    cache_behaviour,
    events,
    experiments,
    latency,
    metrics,
    reports,
)
from zonemeter.operators.stored_results import decode_results
from zonemeter.sources.tables import read_table


def test_hit_rate_definitions_count_different_lines(spark):
    raw_events = [
        ("hit", "0.1"),
        ("HIT", "0.2"),
        ("hit", "n/a"),
        ("HIT", "n/a"),
        ("\tHit", "0"),
        ("miss", "0.3"),
        ("error", "1"),
    ]
    log_df = build_event_log_df(
        spark, [make_log_line(0, evento, t_res=t_res) for evento, t_res in raw_events]
    )
    assert_rows(events.log_counters(log_df), [(f"{RUN}.csv", 7, 2, 1, 1, 0.6667)])
    assert_rows(
        experiments.experiment_rates(log_df).select("hit_rate", "avg_hit_time"),
        [(5 / 6, 0.1)],
    )
    assert_rows(
        latency.outcome_shares(log_df), [(RUN, "HIT", 3, 75.0), (RUN, "MISS", 1, 25.0)]
    )


def test_percentiles_interpolate_and_whiskers_use_observed_values(spark):
    log_df = build_event_log_df(
        spark,
        [make_log_line(0, "hit", t_res=value) for value in ("1", "2", "3", "4", "100")],
    )
    assert_rows(
        experiments.experiment_summary(log_df).select("p95_hit", "p95_miss"),
        [(80.8, 0.0)],
    )
    assert_rows(
        latency.compute_box_plot_stats(log_df),
        [(RUN, "HIT", 5, 100.0, 2.0, 3.0, 4.0, 1.0, 4.0, 1)],
    )


def test_throughput_is_null_for_zero_or_null_duration(spark):
    log_df = build_event_log_df(
        spark,
        [make_log_line(0, "hit"), make_log_line(None, None, file_name="a_b_c.csv")],
    )
    assert_rows(
        experiments.run_summary(log_df),
        [(RUN, 1, 1, 0, 0.0, None, 100.0), ("a_b_c", 1, 0, 1, None, None, 0.0)],
    )


def test_reruns_do_not_mark_planned_experiment_as_present(spark):
    plan_df = table(
        spark,
        "experiment_plan",
        [(1, "zipf", "allkeys-lru", "10mb", 4), (2, "zipf", "lfu", "10mb", 0)],
    )
    names = [
        f"{RUN}.csv",
        f"{RUN}x.csv",
        "zipf_lfu_10mb_.csv",
        "zipf_lfu_10mb_r_1.csv",
        "zipf_lfu_10mb_r2.csv.bak",
    ]
    result_df = experiments.check_plan(
        plan_df,
        build_event_log_df(
            spark, [make_log_line(0, None, file_name=name) for name in names * 2]
        ),
    )
    assert_rows(
        result_df, [(1, RUN, True, 2, 0.5, 0), (2, "zipf_lfu_10mb", False, 0, None, 2)]
    )


def test_missing_experiments_are_zero_in_pivot_but_excluded_from_means(spark):
    log_df = build_event_log_df(
        spark,
        [make_log_line(0, "hit"), make_log_line(0, "miss", file_name=f"{RUN}_r1.csv")],
    )
    summary_df = experiments.experiment_rates(log_df)
    design = reports.ExperimentDesign(["zipf"], ["lru", "fifo"], ["25mb", "10mb"])
    assert_rows(
        reports.hit_rate_pivot(summary_df, design),
        [("zipf", "10mb", 2, 100.0, 0.0), ("zipf", "25mb", 1, 0.0, 0.0)],
    )
    assert_rows(reports.compare_distributions(summary_df), [(2, 0, 50.0, None, None)])


def test_ranking_breaks_ties_by_file_name_not_stem(spark):
    log_df = build_event_log_df(
        spark,
        [
            make_log_line(0, "hit", file_name=name)
            for name in ("a_b_c.csv", "a_b_c-2.csv")
        ],
    )
    ranked_df = reports.rank_experiments(experiments.experiment_rates(log_df), places=1)
    assert_rows(
        ranked_df.select("ranking", "place", "experiment"),
        [("best", 1, "a_b_c-2"), ("worst", 1, "a_b_c-2")],
    )


@pytest.fixture(scope="module")
def one_entry(spark):
    """Events for one key: a hit logged before the first miss at the same timestamp, then events at or just under the TTL."""
    history = [
        (0, "hit"),
        (0, "miss"),
        (0, "miss"),
        (59.999999, "hit"),
        (60, "hit"),
        (60, "miss"),
        (None, "hit"),
    ]
    return build_event_log_df(
        spark,
        [
            make_log_line(seconds, evento, t_res="5" if evento == "miss" else "1")
            for seconds, evento in history
        ],
    )


def test_cache_entry_expires_exactly_at_ttl(one_entry):
    assert_rows(cache_behaviour.classify_misses(one_entry), [(RUN, 1, 1, 1, 1, 1, 1)])
    assert_rows(cache_behaviour.time_saved(one_entry), [(RUN, 3, 1, 4.0)])


def test_rolling_window_includes_ties_and_excludes_lower_bound(one_entry):
    expected = [(3, 1 / 3)] * 3 + [(4, 0.5)] + [(3, 2 / 3)] * 2
    assert_rows(
        cache_behaviour.rolling_hit_rate(one_entry),
        [(line_id, RUN, *row) for line_id, row in enumerate(expected, 1)],
    )


def test_peak_live_keys_counts_overlapping_writes_of_same_key_once(spark):
    writes = [
        (0, "a"),
        (0, "a"),
        (30, "a"),
        (89, "b"),
        (90, "c"),
        (150, "d"),
        (150, "e"),
        (150, None),
        (150, ""),
    ]
    log_df = build_event_log_df(
        spark, [make_log_line(seconds, "miss", key) for seconds, key in writes]
    )
    assert_rows(cache_behaviour.peak_live_keys(log_df), [(RUN, 5, 2, at(89))])


def test_error_burst_spans_gaps_of_exactly_five_seconds(spark):
    errors = [make_log_line(seconds, " Error") for seconds in (4, 9, 14, 19.000001, 20)]
    hits = [
        make_log_line(seconds, "hit") for seconds in (3.999999, 4, 7, 14, 14.000001)
    ]
    assert_rows(
        events.error_bursts(build_event_log_df(spark, errors + hits)),
        [(f"{RUN}.csv", at(4), at(14), 3, 3)],
    )


def test_flatten_messages_validates_json_and_field_types(spark):
    null_fields = (None, None, None)
    expected_by_body = {
        '{"evento": " Hit", "datos": {"key": "ñ, {b}: c", "t_res": 5e-05}}': (
            "ok",
            " Hit",
            "ñ, {b}: c",
            5e-05,
        ),
        '{"evento": "", "datos": {"key": "", "t_res": 0}}': ("ok", "", "", 0.0),
        json.dumps({"evento": "\thit", "datos": {"key": 'ñ "x"', "t_res": -1.5}}): (
            "ok",
            "\thit",
            'ñ "x"',
            -1.5,
        ),
        '{"datos":{"t_res":" 0.5","key":7},"evento":"hit","v":[1]}': (
            "ok",
            "hit",
            "",
            0.5,
        ),
        '{"evento": "hit", "datos": {"key": ["k"], "t_res": true}}': (
            "ok",
            "hit",
            "",
            None,
        ),
        '{"evento": "hit", "datos": {"t_res": "nan"}}': ("ok", "hit", "", None),
        '{"evento": "hit", "datos": {"key": "k", "t_res": 01}}': (
            "bad_json",
            *null_fields,
        ),
        '{"evento": "hit", "datos": {"key": "k", "t_res": 1}}}': (
            "bad_json",
            *null_fields,
        ),
        '[{"evento": "hit", "datos": {}}]': ("bad_json", *null_fields),
        None: ("bad_json", *null_fields),
        '{"evento": 1, "datos": {}}': ("bad_evento", *null_fields),
        '{"Evento": "hit"}': ("bad_evento", *null_fields),
        '{"evento": "hit", "datos": "{}"}': ("bad_datos", *null_fields),
        '{"evento": "hit", "datos": null}': ("bad_datos", *null_fields),
    }
    flattened_df = metrics.flatten_messages(
        table(spark, "metric_messages", [(1, at(0), body) for body in expected_by_body])
    )
    actual_df = flattened_df.select("body", "status", "evento", "cache_key", "t_res")
    assert_rows(actual_df, [(body, *row) for body, row in expected_by_body.items()])


def test_fast_path_matches_json_parser(spark, data_dir):
    messages_df = read_table(spark, data_dir, "metric_messages")
    padded_df = messages_df.withColumn("body", concat(lit(" "), "body"))
    fast_path_df, parsed_df = (
        metrics.flatten_messages(df).drop("body", "t_res_text")
        for df in (messages_df, padded_df)
    )
    assert_rows(fast_path_df, collect_sorted_rows(parsed_df))


def test_duplicate_json_keys_are_accepted_with_default_session_config(spark):
    body = '{"evento":"hit","datos":{"key":"k","t_res":0.1},"x":1,"x":2}'
    flattened_df = metrics.flatten_messages(
        table(spark.newSession(), "metric_messages", [(1, at(0), body)])
    )
    assert_rows(flattened_df.select("status", "t_res"), [("ok", 0.1)])
    stored_df = table(
        spark.newSession(),
        "stored_results",
        [("count:A:conf=0.0", '{"consulta":"q1","x":1,"x":2}', at(0))],
    )
    assert_rows(decode_results(stored_df).select("status"), [("ok",)])
