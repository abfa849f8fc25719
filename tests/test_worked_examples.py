"""Tests for the standard queries on a small synthetic dataset with hand-computed expected results."""

import math

import pyarrow.parquet as pq
import pytest

from tests.builders import NAN, build_arrow_table, at, make_log_line, make_request
from tests.comparison import assert_rows
from zonemeter.queries import discover_queries

KM_PER_DEGREE = 111.32
COUNT_A = "count:A:conf=0.0"
AREA_B = "area:B:conf=0.0"
FIRST = "zipf_lru_25mb"
RERUN = "zipf_lru_25mb_r1"
LARGE = "zipf_lru_200mb"
LFU = "zipf_lfu_25mb"
LFU_RERUN = "zipf_lfu_25mb_r1"

ZONES = [
    ("A", "Ay", -1.0, 1.0, 0.0, 1.0),
    ("B", "Bee", -1.0, 1.0, 0.5, 2.0),
    ("C", "Copy", -1.0, 1.0, 0.0, 1.0),
    ("F", "Flat", 60.0, 60.0, 0.0, 2.0),
    ("I", "Inverted", 1.0, -1.0, 0.0, 1.0),
]
BUILDINGS = [
    (1, 0.0, 0.0, 10.0, 0.7, "t"),
    (2, 0.0, 0.0, 30.0, 0.9, "t"),
    (3, -1.0, 0.5, 30.0, 1.0, "t"),
    (4, -0.001, 1.5, NAN, 0.8, "t"),
    (5, 0.0, 1.0, 99.0, NAN, "t"),
    (6, NAN, 0.0, 5.0, 0.9, "t"),
]
REQUESTS = [
    *[make_request(1, 0)] * 2,
    make_request(2, 20),
    (3, at(60), at(64), "q1", "A", None, None, None),
    make_request(4, 30, "q4", "A", "B"),
    make_request(5, 3600, "q9", "B"),
]
STORED_RESULTS = [
    (COUNT_A, '{"resultado": 3}', at(0)),
    ("count:A:conf=0.8", '{"resultado": 3, "x": 1, "x": 2}', at(0)),
    ("density:B:conf=0.0", '{"n_edificios": 2', at(0)),
    ("density:Z:conf=0.0", "{}", at(0)),
]
RUNS = {
    FIRST: [
        (0, "miss", COUNT_A, "0.010"),
        (0.5, " Hit", COUNT_A, "0.001"),
        (25.5, "hit", COUNT_A, "0.001"),
        (25.5, "hit", COUNT_A, "0.001"),
        (9, "miss", AREA_B, "0.030"),
        (None, "hit", "junk", "0.101"),
    ],
    RERUN: [(None, "miss", None, "n/a")],
    LARGE: [(None, "hit", None, "0.000125")],
    LFU: [(None, "hit", None, None)],
    LFU_RERUN: [(None, "hit", None, None)],
    "zipf_lru_1gb": [(None, "error", None, "5")],
}


def cell_area_km2(grid_row):
    return (KM_PER_DEGREE / 16) ** 2 * math.cos(math.radians((grid_row + 0.5) / 16))


# Maps each query name to a filter condition and the rows expected after filtering.
EXAMPLES = {
    "zone_catalog": (
        "zone_id <> 'B'",
        [
            (
                "A",
                "Ay",
                2 * KM_PER_DEGREE,
                KM_PER_DEGREE,
                2 * KM_PER_DEGREE * KM_PER_DEGREE,
                "ok",
                None,
            ),
            (
                "C",
                "Copy",
                2 * KM_PER_DEGREE,
                KM_PER_DEGREE,
                2 * KM_PER_DEGREE * KM_PER_DEGREE,
                "ok",
                "A",
            ),
            ("F", "Flat", 0.0, KM_PER_DEGREE, 0.0, "flat", None),
            (
                "I",
                "Inverted",
                2 * KM_PER_DEGREE,
                KM_PER_DEGREE,
                2 * KM_PER_DEGREE * KM_PER_DEGREE,
                "inverted",
                None,
            ),
        ],
    ),
    "density_grid_pyramid": (
        "zoom = 4",
        [
            (4, 0, 0, 2, 40.0, 2 / cell_area_km2(0)),
            (4, -16, 8, 1, 30.0, 1 / cell_area_km2(-16)),
            (4, -1, 24, 1, 0.0, 1 / cell_area_km2(-1)),
        ],
    ),
    "zone_overlaps": (
        "true",
        [
            ("A", "B", KM_PER_DEGREE * KM_PER_DEGREE, 2),
            ("A", "C", 2 * KM_PER_DEGREE * KM_PER_DEGREE, 4),
            ("B", "C", KM_PER_DEGREE * KM_PER_DEGREE, 2),
        ],
    ),
    "zone_footprint_quantiles": (
        "zone_id <> 'C'",
        [
            ("A", 3, 20.0, 30.0, 30.0, 30.0, [2, 3, 1]),
            ("B", 1, 30.0, 30.0, 30.0, 30.0, [3]),
        ],
    ),
    "ttl_sweep": (
        "query_type <> 'q4'",
        [
            (ttl, "q1", 3, n, 1 - n / 3)
            for ttl, n in {15: 3, 30: 2, 60: 2, 300: 1, 3600: 1}.items()
        ],
    ),
    "key_popularity": (
        "true",
        [
            (COUNT_A, 3, at(0), at(60), 1, 0.6),
            ("compare:density:A:B:conf=0.0", 1, at(30), at(30), 2, 0.8),
            ("q9:B:conf=0.0", 1, at(3600), at(3600), 3, 1.0),
        ],
    ),
    "zone_demand": (
        "zone_id <> 'C'",
        [("A", 4, 0, 3, 4, 16), ("B", 0, 1, 0, 3, 3), ("F", *[0] * 5), ("I", *[0] * 5)],
    ),
    "request_arrival_delays": (
        "true",
        [(at(0), 4, 0.0, 3.88, 4.0), (at(3600), 1, 0.0, 0.0, 0.0)],
    ),
    "audit_stored_results": (
        "true",
        [
            (COUNT_A, 3, 3, "current"),
            ("count:A:conf=0.8", 3, 2, "outdated"),
            ("density:B:conf=0.0", None, 2, "unreadable"),
        ],
    ),
    "event_timing": (
        "true",
        [
            (1, at(0), "2025-03-03T00:00:00", 0.0, None),
            (2, at(0.5), "2025-03-03T00:00:00.500000", 0.5, 500.0),
            (5, at(9), "2025-03-03T00:00:09", 9.0, 8500.0),
            (3, at(25.5), "2025-03-03T00:00:25.500000", 25.5, 16500.0),
            (4, at(25.5), "2025-03-03T00:00:25.500000", 25.5, 0.0),
        ],
    ),
    "hit_rate_by_query_zone": (
        "true",
        [
            ("zipf", "q1", "A", "Ay", 3, 1, 0.75, 0.01),
            ("zipf", "q2", "B", "Bee", 0, 1, 0.0, 0.03),
            ("zipf", "other", "", None, 4, 1, 0.8, 0.0),
        ],
    ),
    "factor_cube": (
        "distribution = '_all' AND memory = '_all'",
        [
            ("_all", "_all", "_all", 5, 7, 3, 0.7, (2 / 3 + 3) / 5, 0.029),
            ("_all", "lru", "_all", 3, 5, 3, 5 / 8, (2 / 3 + 1) / 3, 0.029),
            ("_all", "lfu", "_all", 2, 2, 0, 1.0, 1.0, 0.0),
        ],
    ),
    "policy_effect_by_cell": ("true", [("zipf", "25mb", 2, 2, 200 / 3, 100 / 3)]),
    "compare_policies": ("true", [(3, 2, 500 / 9, 100.0, 400 / 9)]),
    "cache_warmup_curve": (
        "true",
        [(FIRST, 0, 1, 2, 1 / 3, 1 / 3), (FIRST, 2, 2, 0, 1.0, 0.6)],
    ),
    "key_reuse_gaps": ("true", [("zipf", 0, 2, 2 / 3), ("zipf", 15, 1, 1.0)]),
    "latency_matrix": (
        "memory = '25mb'",
        [
            ("zipf", "lru", "25mb", FIRST, 26.0, 20.0),
            ("zipf", "lfu", "25mb", LFU, 0.0, 0.0),
            *(("uniform", policy, "25mb", None, 0.0, 0.0) for policy in ("lru", "lfu")),
        ],
    ),
    "slice_experiments": (
        "true",
        [
            (FIRST, "25mb", 2, "25 MB", 2 / 3, 1),
            (RERUN, "25mb", 2, "25 MB", 0.0, 2),
            (LARGE, "200mb", 4, "200 MB", 1.0, 3),
        ],
    ),
    "format_summary": (
        f"experiment IN ('{FIRST}', '{LARGE}')",
        [
            (FIRST, "6", "66.7%", "26.00 ms", "20.00 ms", "86.00 ms"),
            (LARGE, "1", "100.0%", "0.12 ms", "0.00 ms", "0.12 ms"),
        ],
    ),
    "latency_outliers": ("true", [(6, FIRST, "HIT", 0.101, "high")]),
    # A count entry is sized as the mean of 32 and 48 bytes. No area entry is stored, so its size is key plus mean payload.
    "cache_memory_need": (
        "true",
        [(FIRST, 40 + 15 + 17, 25 << 20, 72 / (25 << 20), 1)],
    ),
}


@pytest.fixture(scope="module")
def example_dir(spark, tmp_path_factory):
    lines = [
        make_log_line(*event, f"{run}.csv")
        for run, events in RUNS.items()
        for event in events
    ]
    tables = {
        "zones": ZONES,
        "buildings": BUILDINGS,
        "zone_requests": REQUESTS,
        "stored_results": STORED_RESULTS,
        "event_log": [(line_number, *row) for line_number, row in enumerate(lines, 1)],
    }
    output_dir = tmp_path_factory.mktemp("examples")
    for name, rows in tables.items():
        pq.write_table(build_arrow_table(name, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_hand_computed_result(spark, example_dir, name):
    condition, expected = EXAMPLES[name]
    assert_rows(
        discover_queries()[name](spark, example_dir).filter(condition), expected
    )
