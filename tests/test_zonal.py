"""Tests for zonal statistics on synthetic rows: boundaries, missing values, and zero-area, inverted and empty zones."""

import math
import random
from collections import Counter

import pytest

from tests.builders import NAN, build_buildings_df, get_physical_plan, build_zones_df
from tests.comparison import assert_rows
from zonemeter.operators import coverage, grids, zonal, zones
from zonemeter.sources.tables import read_tables

UNIT_AREA_KM2 = 111.32**2 * math.cos(math.radians(0.5))


@pytest.fixture(scope="module")
def land(spark):
    building_rows = [
        (0.5, 0.5, 10.0, 0.7),
        (0.0, 0.0, 20.0, 1.0),
        (0.5, 0.5, NAN, 1.1),
        (0.5, 0.5, -1.0, 0.6),
        (1.0, 1.0, 5.0, NAN),
        (5.0, 5.5, None, 0.9),
        (NAN, 0.5, 5.0, 0.9),
        (None, None, None, None),
    ]
    zones_df = build_zones_df(
        spark,
        A=(0, 1, 0, 1),
        corner=(1, 2, 1, 2),
        flat=(5, 5, 5, 6),
        inverted=(1, 0, 0, 1),
    )
    return build_buildings_df(spark, building_rows), zones_df


def test_building_on_shared_corner_is_assigned_to_both_zones(land):
    zone_a_rows = [(building_id, "A", 1) for building_id in range(1, 5)]
    assert_rows(
        zones.assign_zones(*land),
        [*zone_a_rows, (5, "A", 2), (5, "corner", 2), (6, "flat", 1)],
    )


def test_buildings_with_missing_area_are_counted_but_excluded_from_mean(land):
    expected = [
        ("A", 0.0, 9.67, 29.0, 4),
        ("A", 0.7, 15.0, 30.0, 3),
        ("flat", 0.0, None, 0.0, 1),
        ("flat", 0.7, None, 0.0, 1),
    ]
    empty_zone_rows = [
        (zone, threshold, 0.0, 0.0, 0)
        for zone in ("corner", "inverted")
        for threshold in (0.0, 0.7)
    ]
    assert_rows(
        zonal.compute_footprint_areas(*land, [0.7, 0.0, 0.7]),
        expected + empty_zone_rows,
    )


def test_zero_area_zone_has_zero_density_and_ties_share_rank(land):
    tied_rows = [(zone, 0.0, 2, 0) for zone in ("corner", "flat", "inverted")]
    assert_rows(
        zonal.rank_zones_by_density(*land), [("A", 3 / UNIT_AREA_KM2, 1, 3), *tied_rows]
    )


def test_histograms_keep_empty_buckets_only_for_zones_with_buildings(land):
    expected = [
        ("A", 5, [0, 0, 1, 1, 1], 2),
        ("corner", 5, [0] * 5, 1),
        ("flat", 5, [0, 0, 0, 0, 1], 0),
        ("inverted", 5, [], 0),
    ]
    assert_rows(zonal.compute_histograms(*land, [5]), expected)


def test_invalid_parameters_raise(land):
    with pytest.raises(ValueError, match="bin"):
        zonal.confidence_histogram(*land, bins=0)
    with pytest.raises(ValueError, match="threshold"):
        zonal.threshold_statistics(*land, [])


def test_unknown_zone_has_no_buildings(land):
    assert_rows(zones.extract_zone(*land, "nowhere", 0.0), [])


def test_quality_counts_treat_null_and_nan_alike(spark, land):
    buildings_df = build_buildings_df(
        spark, [(NAN, 0.0, 0.0, None), (None, 0.0, 0.0, NAN), (1.0, 1.0, 2.0, 1.0)]
    )
    assert_rows(
        coverage.tile_quality(buildings_df, land[1]), [("t1", 3, 2, 2, 2, 1, 2, 1)]
    )


def test_overlap_groups_are_transitive_and_count_buildings_once(spark):
    zones_df = build_zones_df(
        spark,
        d=(0, 1, 0, 1),
        b=(1, 2, 1, 2),
        c=(2, 2, 0, 9),
        a=(0, 1, 0, 1),
        far=(7, 8, 7, 8),
        x=(1, 0, 0, 1),
        y=(1, 0, 0, 1),
    )
    buildings_df = build_buildings_df(
        spark, [(1.0, 1.0, 1.0, 1.0), (2.0, 5.0, None, None)]
    )
    singleton_groups = [(zone, zone, 1, 0) for zone in ("far", "x", "y")]
    assert_rows(
        coverage.overlap_groups(buildings_df, zones_df),
        [(zone, "a", 4, 2) for zone in "abcd"] + singleton_groups,
    )


def test_finds_nearest_zone_at_each_search_radius(spark):
    zones_df = build_zones_df(
        spark,
        b=(-1, 0, -1, 1),
        a=(-1, 0, 0, 2),
        inverted=(1, 0, -1, 1),
        polar=(89, 90, 10, 20),
    )
    points = [(km / 111.32, 0.5) for km in (-1, 0.1, 0.9, 4.9, 5.1)] + [
        (89.99, 100.0),
        (95.0, 0.0),
    ]
    polar_distance_km = 111.32 * 80 * math.cos(math.radians(89.99))
    assert_rows(
        coverage.nearest_zones(
            build_buildings_df(spark, [(*point, 1.0, 1.0) for point in points]),
            zones_df,
        ),
        [
            (2, "a", 0.1),
            (3, "a", 0.9),
            (4, "a", 4.9),
            (5, None, None),
            (6, "polar", polar_distance_km),
        ],
    )


def reference_quadtree_split(
    points, south, north, west, east, quadkey, capacity, max_depth
):
    if len(points) <= capacity or len(quadkey) > max_depth:
        return Counter(quadkey for _ in points)
    mid_lat = (south + north) / 2
    mid_lon = (west + east) / 2
    quadrants = [
        (*lat_range, *lon_range)
        for lat_range in ((south, mid_lat), (mid_lat, north))
        for lon_range in ((west, mid_lon), (mid_lon, east))
    ]
    leaf_counts = Counter()
    for digit, bounds in enumerate(quadrants):
        quadrant_points = [
            point
            for point in points
            if 2 * (point[0] >= mid_lat) + (point[1] >= mid_lon) == digit
        ]
        leaf_counts += reference_quadtree_split(
            quadrant_points, *bounds, f"{quadkey}{digit}", capacity, max_depth
        )
    return leaf_counts


@pytest.mark.parametrize("max_depth", [0, 12, 31])
def test_quadtree_split_matches_recursive_reference_including_midpoints(
    spark, max_depth
):
    zone_bounds = {
        "odd": (-33.445, -33.42, -70.64, -70.6),
        "flat": (-33.43, -33.43, -70.64, -70.6),
    }
    rng = random.Random(5)

    def sample_near_boundary(low, high):
        for _ in range(rng.randrange(12)):
            low, high = (
                (low, (low + high) / 2)
                if rng.random() < 0.8
                else ((low + high) / 2, high)
            )
        return rng.choice(
            [low, high, math.nextafter(high, low), rng.uniform(low, high)]
        )

    points = [
        (sample_near_boundary(-33.445, -33.42), sample_near_boundary(-70.64, -70.6))
        for _ in range(600)
    ] + [(-33.43, -70.61)] * 5
    expected = [
        (zone, quadkey, len(quadkey) - 1, n)
        for zone, bounds in zone_bounds.items()
        for quadkey, n in reference_quadtree_split(
            [point for point in points if bounds[0] <= point[0] <= bounds[1]],
            *bounds,
            "r",
            3,
            max_depth,
        ).items()
    ]
    buildings_df = build_buildings_df(spark, [(*point, None, None) for point in points])
    assert_rows(
        grids.split_crowded_zones(
            buildings_df, build_zones_df(spark, **zone_bounds), 3, max_depth
        ),
        expected,
    )


def test_count_buildings_uses_column_pruning_and_predicate_pushdown(spark, data_dir):
    plan = get_physical_plan(
        zonal.count_buildings(
            *read_tables(spark, data_dir, "buildings", "zones"), [0.7]
        )
    )
    assert (
        "ReadSchema: struct<latitude:double,longitude:double,confidence:double>" in plan
    )
    assert "GreaterThanOrEqual(confidence,0.7)" in plan
    assert "GreaterThanOrEqual(latitude," in plan
