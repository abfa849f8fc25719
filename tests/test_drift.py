"""Tests for latency drift, which compares each run's latency distribution with that of its peer runs."""

import random

import numpy as np

from tests.builders import RUN, make_log_line, build_event_log_df
from tests.comparison import assert_rows
from zonemeter.operators.drift import latency_drift


def test_drift_matches_hand_computed_cdf_differences(spark):
    samples = {
        (RUN, " hit"): ["1", "2", "2.0", "4", "n/a", None],
        (f"{RUN}_r1", "HIT"): ["2e0", "3"],
        (RUN, "miss"): ["-0.0", "-1"],
        (f"{RUN}_r2", "miss"): ["0"],
        (RUN.upper(), "hit"): ["9"],
        (RUN, "error"): ["1"],
    }
    lines = [
        make_log_line(None, evento, None, text, f"{run}.csv")
        for (run, evento), texts in samples.items()
        for text in texts
    ]
    expected = [
        (RUN, "HIT", 4, 2, 0.25, 0.25),
        (f"{RUN}_r1", "HIT", 2, 4, 0.25, 0.25),
        (RUN, "MISS", 2, 1, 0, 0.5),
        (f"{RUN}_r2", "MISS", 1, 2, 0.5, 0),
        (RUN.upper(), "HIT", 1, 0, None, None),
    ]
    assert_rows(latency_drift(build_event_log_df(spark, lines)), expected)


def test_range_partitioned_run_matches_brute_force_cdf_differences(spark):
    rng, sizes = random.Random(6), [900, 60, 25, 1]
    runs = {
        f"{RUN}_r{n}": [round(rng.expovariate(1 + n), 1) for _ in range(size)]
        for n, size in enumerate(sizes)
    }
    all_latencies = np.concatenate(list(runs.values()))[:, None]
    expected = []
    for run, run_latencies in runs.items():
        peer_latencies = [
            latency for other in runs if other != run for latency in runs[other]
        ]
        cdf_diffs = (peer_latencies <= all_latencies).mean(axis=1) - (
            run_latencies <= all_latencies
        ).mean(axis=1)
        expected.append(
            (
                run,
                "MISS",
                len(run_latencies),
                len(peer_latencies),
                cdf_diffs.max(),
                -cdf_diffs.min(),
            )
        )
    lines = [
        make_log_line(0, "miss", "k", str(latency), f"{run}.csv")
        for run in runs
        for latency in runs[run]
    ]
    assert_rows(latency_drift(build_event_log_df(spark, lines), band_rows=8), expected)
