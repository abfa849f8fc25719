"""Test neighbour searches against brute force on dense clusters, duplicates, the equator, a pole and the antimeridian."""

import math
import random

import pytest

from tests.builders import NAN, build_buildings_df
from tests.comparison import assert_rows
from zonemeter.operators.neighbourhoods import (
    cluster_buildings,
    find_duplicate_footprints,
)

INVALID_BUILDINGS = [
    (NAN, 0.0, 1.0, 0.9),
    (None, 0.0, 1.0, 0.9),
    (91.0, 0.0, 1.0, 0.9),
    (91.0, 0.0, 1.0, 0.8),
]


def metres(point_a, point_b):
    scaled_lon_delta = (point_a[1] - point_b[1]) * math.cos(
        math.radians((point_a[0] + point_b[0]) / 2)
    )
    return 111320 * math.hypot(point_a[0] - point_b[0], scaled_lon_delta)


def make_random_buildings(radius_m, confidences):
    rng, points = random.Random(6), []
    for latitude, longitude in [(0, 0), (-33.4, -70.6), (70, 180), (70, -180), (90, 0)]:
        for spread in [0.3] * 25 + [4] * 45:
            lat_offset, lon_offset = (
                rng.gauss(0, spread * radius_m / 111320) for _ in range(2)
            )
            lon_offset /= math.cos(math.radians(min(latitude, 89.9999)))
            points.append(
                (
                    min(latitude + lat_offset, 90.0),
                    max(-180.0, min(longitude + lon_offset, 180.0)),
                )
            )
    return [
        (*point, 1.0, rng.choice(confidences)) for point in points + points[:10] * 3
    ]


@pytest.mark.parametrize("cell_points", [12, 1000])
def test_duplicate_footprints_match_brute_force_pairwise_comparison(spark, cell_points):
    rows = make_random_buildings(2, [0.5, 0.9, -1.0, None, NAN])
    sort_keys = {
        building_id: (-row[3] if row[3] in (0.5, 0.9, -1.0) else math.inf, building_id)
        for building_id, row in enumerate(rows, 1)
    }
    expected = []
    for building_id, row in enumerate(rows, 1):
        nearby_ids = [
            other_id for other_id in sort_keys if metres(row, rows[other_id - 1]) <= 2
        ]
        if (best_id := min(nearby_ids, key=sort_keys.get)) != building_id:
            expected.append(
                (
                    building_id,
                    best_id,
                    metres(row, rows[best_id - 1]),
                    len(nearby_ids) - 1,
                )
            )
    assert_rows(
        find_duplicate_footprints(
            build_buildings_df(spark, rows + INVALID_BUILDINGS), cell_points=cell_points
        ),
        expected,
    )


@pytest.mark.parametrize("cell_points", [2, 1000])
def test_clusters_match_bfs_connected_components(spark, cell_points):
    rows = make_random_buildings(25, [0.7, 1.5])
    unvisited, expected = dict(enumerate(rows, 1)), []
    while unvisited:
        cluster = [min(unvisited)]
        del unvisited[cluster[0]]
        for member_id in cluster:
            for other_id in [
                other_id
                for other_id, row in unvisited.items()
                if metres(rows[member_id - 1], row) <= 25
            ]:
                cluster.append(other_id)
                del unvisited[other_id]
        expected += [(member_id, cluster[0], len(cluster)) for member_id in cluster]
    buildings_df = build_buildings_df(
        spark, [*rows, *INVALID_BUILDINGS, (0.0, 0.0, 1.0, NAN), (0.0, 0.0, 1.0, 0.69)]
    )
    assert_rows(cluster_buildings(buildings_df, cell_points=cell_points), expected)
