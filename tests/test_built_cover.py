"""Tests for clipping building outlines to zone boundaries. The malformed outlines are synthetic test data."""

import gzip
import math
import random
from fractions import Fraction
from itertools import pairwise

import pytest
from pyspark.sql.functions import col

from tests.builders import get_physical_plan, settings, table, build_zones_df
from tests.comparison import assert_rows
from zonemeter import commands
from zonemeter.jobs import land_cover
from zonemeter.operators.built_cover import built_cover, clip_outlines_to_zones
from zonemeter.plans.box_join import shapes_on_boxes
from zonemeter.sources.deliveries import parse_outlines

# Test coordinates are in units of STEP_DEGREES. SQUARE_M2 is the area of one unit square at the equator, in square metres.
STEP_DEGREES = 2**-13
SQUARE_M2 = (STEP_DEGREES * 111_320) ** 2
BOX_SCHEMA = "lat_min double, lat_max double, lon_min double, lon_max double"

U_SHAPE = [(0, -3), (3, -3), (3, 1), (2, 1), (2, -2), (1, -2), (1, 1), (0, 1)]
DIAMOND = [(10, -2), (12, 0), (10, 2), (8, 0)]


def make_polygon_wkt(points, step=STEP_DEGREES):
    return f"POLYGON(({', '.join(f'{x * step!r} {y * step!r}' for x, y in [*points, points[0]])}))"


def parse_geometries(spark, geometries):
    lines = [
        "confidence,geometry",
        *(f'{i},"{geometry}"' for i, geometry in enumerate(geometries)),
    ]
    return parse_outlines(
        table(
            spark,
            "building_lines",
            [(n, "a.csv", line) for n, line in enumerate(lines)],
        )
    ).rows


def clipped_area(points, south, north, west, east):
    """Compute the exact clipped area with Sutherland-Hodgman clipping and the shoelace formula, using fractions."""
    points = [tuple(map(Fraction, point)) for point in points]
    for axis, limit, sign in (
        (1, south, 1),
        (1, north, -1),
        (0, west, 1),
        (0, east, -1),
    ):
        clipped_points = []
        for start, end in pairwise(points + points[:1]):
            start_dist, end_dist = (
                sign * (point[axis] - Fraction(limit)) for point in (start, end)
            )
            if start_dist * end_dist < 0:
                clipped_points.append(
                    tuple(
                        a + (b - a) * start_dist / (start_dist - end_dist)
                        for a, b in zip(start, end, strict=True)
                    )
                )
            if end_dist >= 0:
                clipped_points.append(end)
        points = clipped_points
    return float(
        abs(
            sum(
                x0 * y1 - x1 * y0
                for (x0, y0), (x1, y1) in pairwise(points + points[:1])
            )
        )
        / 2
    )


def test_built_cover_matches_hand_computed_areas(spark):
    boxes = {
        "whole": (-4, 4, -1, 4),
        "two prongs": (-1, 1, 0, 3),
        "the gap": (-1, 1, 1, 2),
        "inside the diamond": (-0.5, 0.5, 9.5, 10.5),
        "corners cut": (-1.5, 1.5, 8.5, 11.5),
        "tip": (-4, 4, 11, 13),
        "touching": (-1, 1, 12, 13),
        "province": (-8192, 8192, -8192, 8192),
        "flat": (0, 0, 0, 12),
        "inverted": (4, -4, 13, -1),
    }
    zones_df = build_zones_df(
        spark,
        **{
            name: tuple(edge * STEP_DEGREES for edge in box)
            for name, box in boxes.items()
        },
    )
    outlines_df = parse_geometries(
        spark,
        [
            make_polygon_wkt(U_SHAPE),
            make_polygon_wkt(U_SHAPE[::-1]),
            make_polygon_wkt(DIAMOND),
        ],
    )
    zone_stats = {
        "whole": (2, 18, 40),
        "two prongs": (2, 8, 6),
        "inside the diamond": (1, 1, 1),
        "corners cut": (1, 7, 9),
        "tip": (1, 1, 16),
        "province": (3, 26, 16384**2),
    }
    expected = [
        (name, n, built_area * SQUARE_M2, 100 * built_area / zone_area)
        for name, (n, built_area, zone_area) in zone_stats.items()
    ]
    assert_rows(
        built_cover(outlines_df, zones_df),
        expected + [(name, 0, 0, 0) for name in boxes if name not in zone_stats],
    )


def test_random_concave_outlines_of_varying_size_match_exact_clipping(spark):
    rng, rings, boxes = random.Random(5), [], {}
    for _ in range(120):
        x, y, size = (
            rng.gauss(-70.6, 0.002),
            rng.gauss(-33.4, 0.002),
            10 ** rng.uniform(-4, 0),
        )
        polar_coords = [
            (i * math.tau / 9, size * rng.uniform(0.2, 1)) for i in range(9)
        ]
        rings.append(
            [
                (x + radius * math.cos(angle), y + radius * math.sin(angle))
                for angle, radius in polar_coords
            ]
        )
    for zone_index in range(25):
        x, y, size = (
            rng.gauss(-70.6, 0.002),
            rng.gauss(-33.4, 0.002),
            10 ** rng.uniform(-3.5, 0),
        )
        boxes[f"Z{zone_index}"] = (y, y + size, x - size, x)
    expected = [
        (name, area_m2)
        for name, box in boxes.items()
        for ring in rings
        if (
            area_m2 := clipped_area(ring, *box)
            * 111_320**2
            * math.cos(math.radians((box[0] + box[1]) / 2))
        )
        >= 0.001
    ]
    clipped_df = clip_outlines_to_zones(
        parse_geometries(spark, [make_polygon_wkt(ring, 1) for ring in rings]),
        build_zones_df(spark, **boxes),
    )
    assert "BroadcastHashJoin [_cell" in get_physical_plan(
        clipped_df
    ) and "Python" not in get_physical_plan(clipped_df)
    assert_rows(clipped_df, expected)


def test_accepts_only_single_closed_ring_with_valid_coordinates(spark):
    valid_wkts = [
        "POLYGON((0 0, 1 0, 1 1, 0 0))",
        "POLYGON((-180 -90, +180. 9e1, .5 1, -1.8e2 -90.0))",
        make_polygon_wkt(
            [(math.cos(i / 1000), math.sin(i / 1000)) for i in range(6000)]
        ),
    ]
    invalid_wkts = [
        "",
        "POLYGON EMPTY",
        "POLYGON((0 0, 1 0, 0 0))",
        "POLYGON((0 0, 1 0, 1 1, 0 1))",
        "POLYGON((0 0, 181 0, 1 1, 0 0))",
        "POLYGON((0 0, 1 -90.1, 1 1, 0 0))",
        "POLYGON((0 0, 1e999 0, 1 1, 0 0))",
        "POLYGON((0 0, nan 0, 1 1, 0 0))",
        "POLYGON((0 0 0, 1 0 0, 1 1 0, 0 0 0))",
        "POLYGON((0 0, 3 0, 3 3, 0 0), (1 1, 2 1, 2 2, 1 1))",
        "POLYGON((0 0, 1 0, 1 1, 0 0)",
        "MULTIPOLYGON((0 0, 1 0, 1 1, 0 0))",
    ]
    expected = [(i, i < len(valid_wkts)) for i in range(len(valid_wkts + invalid_wkts))]
    assert_rows(
        parse_geometries(spark, valid_wkts + invalid_wkts).select(
            "confidence", "is_readable"
        ),
        expected,
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 4000])
def test_box_join_emits_each_intersecting_pair_once_for_any_join_strategy(
    spark, broadcast_bytes
):
    rng = random.Random(2)

    def random_box(box_id):
        south = rng.randint(-9, 9) / 512
        west = rng.randint(-9, 9) / 512
        size = 2.0 ** rng.randint(-11, 6)
        return box_id, south, south + size, west, west + size * rng.choice([0, 1])

    shapes = [random_box(i) for i in range(60)]
    boxes = [random_box(i) for i in range(60)]
    joined_df = shapes_on_boxes(
        table(spark, f"a int, {BOX_SCHEMA}", shapes),
        table(spark, f"b int, {BOX_SCHEMA}", boxes),
        broadcast_bytes,
    )
    expected = [
        (shape[0], box[0])
        for shape in shapes
        for box in boxes
        if all(
            max(shape[min_idx], box[min_idx])
            <= min(shape[min_idx + 1], box[min_idx + 1])
            for min_idx in (1, 3)
        )
    ]
    assert_rows(joined_df.select("a", "b"), expected)


def test_handles_empty_inputs(spark):
    outlines_df = parse_geometries(spark, [make_polygon_wkt(DIAMOND)])
    zones_df = build_zones_df(spark, A=(-1, 1, -1, 1))
    assert_rows(
        built_cover(outlines_df.filter(col("confidence") > 1), zones_df),
        [("A", 0, 0, 0)],
    )
    assert_rows(built_cover(outlines_df, zones_df.limit(0)), [])


def test_command_reports_invalid_files_and_lines(spark, tmp_path, folder, caplog):
    (tmp_path / "delivery").mkdir()
    diamond = f'"{make_polygon_wkt(DIAMOND)}"'
    lines = [
        "geometry,confidence",
        f"{diamond},0.9",
        f"{diamond},0.9",
        f"{diamond},-0.1",
        f"{diamond},n/a",
        "POLY,1",
    ]
    (tmp_path / "delivery" / "a.csv.gz").write_bytes(
        gzip.compress("\n".join(lines).encode())
    )
    (tmp_path / "delivery" / "b.csv").write_text(f"geometry,score\n{diamond},0.9\n")
    build_zones_df(
        spark, A=(-STEP_DEGREES, STEP_DEGREES, 9 * STEP_DEGREES, 11 * STEP_DEGREES)
    ).write.parquet(str(tmp_path / "zones"))
    cover_df = commands.built_cover(
        spark, str(tmp_path / "delivery"), folder.path, str(tmp_path / "zones")
    )
    assert_rows(cover_df, [("A", 2, 8 * SQUARE_M2, 200)])
    assert_rows(folder.read(land_cover.OUTLINE_QUALITY_TABLE), [("a.csv.gz", 5, 1)])
    assert_rows(folder.read("set_aside"), [("b.csv", ["confidence"])])
    assert "a file lacks a needed column: b.csv" in caplog.text


def count_join_output_rows(plan):
    """Return the total number of rows output by the join nodes of an executed plan."""
    child_row_count = sum(
        count_join_output_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )
    return child_row_count + (
        plan.metrics().apply("numOutputRows").value()
        if "Join" in plan.nodeName()
        else 0
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_oversized_shape_and_box_do_not_cause_join_explosion(spark, broadcast_bytes):
    small_boxes = [
        (i, 1.0002, 1.0003, i / 64 + 0.0002, i / 64 + 0.0003) for i in range(300)
    ]
    rows = [*small_boxes, (300, -80.0, 80.0, -170.0, 170.0)]
    # Disable pushdown so the exact intersection filter stays above the join, which then outputs every candidate pair.
    excluded_rules = ("PushDownPredicates", "PushPredicateThroughJoin", "ReorderJoin")
    no_pushdown_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.optimizer.excludedRules": ",".join(
            f"org.apache.spark.sql.catalyst.optimizer.{r}" for r in excluded_rules
        ),
    }
    with settings(spark, no_pushdown_conf):
        joined_df = shapes_on_boxes(
            table(spark, f"a int, {BOX_SCHEMA}", rows),
            table(spark, f"b int, {BOX_SCHEMA}", rows),
            broadcast_bytes,
        )
        assert len(joined_df.collect()) == 3 * 300 + 1
        assert (
            count_join_output_rows(joined_df._jdf.queryExecution().executedPlan())
            < 4 * 300
        )
