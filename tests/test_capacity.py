"""Tests for reuse distances and the capacity curve, using hand-computed cases and a brute-force reference."""

import random

import numpy as np
import pytest

from tests.builders import RUN, make_log_line, build_event_log_df, table
from tests.comparison import assert_rows
from zonemeter.operators.capacity import capacity_curve
from zonemeter.plans import nesting


def reference_capacity_curve(experiment, requests):
    """Yield capacity curve rows computed by brute force from (time, key) requests given in log order."""
    times, keys = zip(*sorted(requests, key=lambda request: request[0]), strict=True)
    distances = []
    for i, key in enumerate(keys):
        previous_indices = [j for j in range(i) if keys[j] == key]
        if previous_indices and times[i] - times[previous_indices[-1]] < 60:
            distances.append(len(set(keys[previous_indices[-1] + 1 : i])))
    for exponent in range(max(distances, default=0).bit_length() + 1):
        hits = sum(distance < 2**exponent for distance in distances)
        yield experiment, 2**exponent, len(keys), hits, hits / len(keys)


def test_capacity_curve_matches_hand_computed_values(spark):
    lines = [
        *(make_log_line(second, "hit", key) for second, key in enumerate("abbcbda")),
        make_log_line(3.5, "miss", None),
        make_log_line(3.5, "miss", ""),
        make_log_line(None, "miss", "a"),
        make_log_line(7, "junk", "A"),
        make_log_line(63, "error", "c"),
        make_log_line(0, "miss", "a", file_name="zipf_lfu_10mb.csv"),
        make_log_line(60, "miss", "a", file_name="zipf_lfu_10mb.csv"),
        make_log_line(0, "miss", "a", file_name="registro_metricas.csv"),
        make_log_line(None, "miss", "a", file_name="uniform_lru_10mb.csv"),
    ]
    # Key b has reuse distances 0 and 1, and key a has 3. Key c recurs after exactly 60 seconds, so it is not a reuse.
    expected = [
        (RUN, 1, 9, 1, 1 / 9),
        (RUN, 2, 9, 2, 2 / 9),
        (RUN, 4, 9, 3, 3 / 9),
        ("zipf_lfu_10mb", 1, 2, 0, 0),
    ]
    assert_rows(capacity_curve(build_event_log_df(spark, lines)), expected)
    assert_rows(capacity_curve(build_event_log_df(spark, [])), [])


def test_partitioned_log_matches_brute_force_with_key_and_timestamp_skew(spark):
    rng = random.Random(3)

    def random_request():
        return rng.choice([100, rng.randrange(300)]), rng.choice(
            ["hot", *rng.choices(keys, k=2)]
        )

    keys = [f"k{i}" for i in range(90)]
    logs = {
        RUN: [random_request() for _ in range(900)],
        "uniform_lru_10mb": [random_request() for _ in range(40)],
    }
    lines = [
        make_log_line(time, "hit", key, file_name=f"{name}.csv")
        for name, log in logs.items()
        for time, key in log
    ]
    expected = [
        row for name, log in logs.items() for row in reference_capacity_curve(name, log)
    ]
    assert_rows(
        capacity_curve(build_event_log_df(spark, lines).repartition(5), task_rows=24),
        expected,
    )


def test_counts_nested_intervals_across_multiple_levels_of_small_blocks(
    spark, monkeypatch
):
    def size_checked_weight_inside(
        starts, ends, weights, original_fn=nesting.weight_inside
    ):
        assert len(starts) < 150
        return original_fn(starts, ends, weights)

    positions = random.Random(4).sample(range(4000), 600)
    intervals = [(i % 2, *sorted(positions[2 * i : 2 * i + 2])) for i in range(290)]
    expected = [
        (
            log,
            start,
            end,
            sum(
                inner[0] == log and start < inner[1] and inner[2] < end
                for inner in intervals
            ),
        )
        for log, start, end in intervals
    ]
    monkeypatch.setattr(nesting, "weight_inside", size_checked_weight_inside)
    intervals_df = table(spark, "log int, start long, end long", intervals)
    assert_rows(
        nesting.with_nested_count(intervals_df, ["log"], block_positions=8), expected
    )


@pytest.mark.parametrize("size", [1, 2, 50, 400])
def test_weight_inside_excludes_intervals_with_tied_endpoints(size):
    starts, ends, weights = np.random.default_rng(size).integers(0, 12, (3, size))
    is_inside = (starts > starts[:, None]) & (ends < ends[:, None])
    assert (
        nesting.weight_inside(starts, ends, weights).tolist()
        == (is_inside @ weights).tolist()
    )
