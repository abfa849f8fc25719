"""Tests for nearest-neighbor building distances against hand-computed cases and a brute-force reference."""

import numpy as np
import pytest

from tests.builders import NAN, build_buildings_df, table, build_zones_df
from tests.comparison import assert_rows
from zonemeter.operators.spacing import zone_spacings
from zonemeter.plans import nearest
from zonemeter.plans.box_join import shapes_on_boxes
from zonemeter.plans.nearest import with_nearest_distance


@pytest.mark.parametrize("block_sites", [16, 4096])
def test_matches_brute_force_for_clustered_collinear_polar_and_isolated_sites(
    spark, block_sites
):
    rng = np.random.default_rng(7)
    sites = np.concatenate(
        [
            rng.normal([-33.4, -70.6], 0.01, (500, 2)),
            rng.normal([-33.4, -70.6], 1e-9, (300, 2)),
            np.column_stack([np.zeros(100), np.arange(-50, 50) / 1024]),
            rng.uniform([88, -180], [90, 180], (60, 2)),
            rng.uniform([-90, -180], [90, 180], (30, 2)),
            [[90, 180], [-90, -180], [10, 180], [10, -180]],
        ]
    )
    delta_lat, delta_lon = (axis[:, None] - axis for axis in sites.T)
    distances_m = 111_320 * np.hypot(
        delta_lat, delta_lon * np.cos(np.radians((sites[:, :1] + sites[:, 0]) / 2))
    )
    np.fill_diagonal(distances_m, np.inf)
    sites_df = table(
        spark,
        "site int, latitude double, longitude double",
        [(n, *coords) for n, coords in enumerate(sites)],
    )
    assert_rows(
        with_nearest_distance(sites_df, block_sites).select("site", "metres"),
        enumerate(distances_m.min(axis=1)),
    )


def test_interior_sites_skip_cross_tile_search(spark, monkeypatch):
    probe_counts = []

    def shapes_on_boxes_spy(shapes, boxes):
        probe_counts.append(shapes.count())
        return shapes_on_boxes(shapes, boxes)

    monkeypatch.setattr(nearest, "shapes_on_boxes", shapes_on_boxes_spy)
    grid_df = spark.range(10_000).selectExpr(
        "(id div 100) / 1024 AS latitude", "(id % 100) / 1024 AS longitude"
    )
    distances_m = [row.metres for row in with_nearest_distance(grid_df).collect()]
    assert distances_m == pytest.approx([111_320 / 1024] * 10_000, rel=1e-5)
    assert probe_counts[0] < 2500


def test_zone_spacings_match_hand_computed_values(spark):
    zones_df = build_zones_df(
        spark,
        town=(0, 4, 0, 0),
        copy=(0, 4, 0, 0),
        edge=(4, 5, 0, 1),
        empty=(8, 9, 0, 1),
    )
    valid_rows = [(latitude, 0.0, None, 0.0) for latitude in (0.0, -0.0, 1.0, 4.0, 6.0)]
    invalid_rows = [
        (3.9, 0.0, 1.0, NAN),
        (3.9, 0.0, 1.0, -0.1),
        (None, 0.0, 1.0, 1.0),
        (4.0, 180.5, 1.0, 1.0),
    ]
    town_stats = (4, 0.75 * 111_320, 0.5 * 111_320, 2 * 111_320)
    expected = [
        ("town", *town_stats),
        ("copy", *town_stats),
        ("edge", 1, *[2 * 111_320] * 3),
    ]
    assert_rows(
        zone_spacings(build_buildings_df(spark, valid_rows + invalid_rows), zones_df),
        expected,
    )


@pytest.mark.parametrize("buildings", [0, 1])
def test_no_spacing_with_fewer_than_two_buildings(spark, buildings):
    spacings_df = zone_spacings(
        build_buildings_df(spark, [(0.5, 0.5, 1.0, 1.0)] * buildings),
        build_zones_df(spark, A=(0, 1, 0, 1)),
    )
    assert_rows(spacings_df, [("A", 1, None, None, None)] * buildings)
