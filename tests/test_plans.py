"""Compare skew-safe operations with brute-force results, using low thresholds to exercise the large-data code paths."""

import random
from collections import defaultdict
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id

from tests.builders import NAN, get_physical_plan, settings, table
from tests.comparison import assert_rows, collect_sorted_rows
from zonemeter.plans.box_join import find_intersecting_boxes, join_points_to_boxes
from zonemeter.plans.components import connected_components
from zonemeter.plans.hot_groups import max_band_count, find_split_points
from zonemeter.plans.joins import broadcast_if_small, lookup
from zonemeter.plans.lifetimes import with_covering_write
from zonemeter.plans.lineage import materialize_with_metrics, get_checkpoint_dir
from zonemeter.plans.piles import get_covering_boxes, with_overlap_group
from zonemeter.plans.quantiles import exact_quantiles
from zonemeter.plans.running import (
    running_max,
    running_sum,
    with_global_running_aggregates,
    with_running_aggregates,
)
from zonemeter.plans.timeline import merge_spans

BOXES_SCHEMA = "box int, lat_min double, lat_max double, lon_min double, lon_max double"
INFINITY = float("inf")


@pytest.fixture(scope="module")
def boxes():
    rng = random.Random(1)
    rows = [
        (-90.0, 90.0, -180.0, 180.0),
        (-INFINITY, INFINITY, 0.0, 0.0),
        (0.5, 0.25, 0.0, 1.0),
        (0.0, NAN, 0.0, 1.0),
    ]
    for _ in range(120):
        scale = 4.0 ** rng.randint(-7, 1)
        south, west, height, width = (
            rng.randint(low, 4) * scale for low in (-4, -4, 0, 0)
        )
        rows.append((south, south + height, west, west + width))
    return [(box_id, *row) for box_id, row in enumerate(rows + rows[-3:])]


@pytest.mark.parametrize("broadcast_bytes", [0, 20_000, 1 << 20])
def test_points_join_only_to_containing_boxes(spark, boxes, broadcast_bytes):
    corners = {
        (box[lat], box[lon]) for box in boxes[4:] for lat in (1, 2) for lon in (3, 4)
    }
    points = [*corners, (NAN, 0.0), (0.0, NAN), (1e300, 0.0), (-600.0, 0.0)]
    expected = [
        (*point, box[0])
        for point in points
        for box in boxes
        if box[1] <= point[0] <= box[2] and box[3] <= point[1] <= box[4]
    ]
    points_df = table(
        spark, "latitude double, longitude double", [*points, (None, 0.0)]
    )
    result_df = join_points_to_boxes(
        points_df, table(spark, BOXES_SCHEMA, boxes), broadcast_bytes
    )
    assert ("BroadcastHashJoin" in get_physical_plan(result_df)) == (
        broadcast_bytes > 0
    )
    assert_rows(result_df.select("latitude", "longitude", "box"), expected)


def test_join_to_empty_boxes_table_returns_no_rows(spark):
    points_df = table(spark, "latitude double, longitude double", [(0.0, 0.0)])
    assert_rows(
        join_points_to_boxes(points_df, table(spark, BOXES_SCHEMA, [])).select(
            "latitude", "box"
        ),
        [],
    )


def test_intersecting_boxes_are_paired_once(spark, boxes):
    def intersects(left, right):
        return all(
            low[axis] <= high[axis + 1]
            for axis in (1, 3)
            for low in (left, right)
            for high in (left, right)
        )

    expected = [
        (left[0], right[0])
        for left, right in combinations(boxes, 2)
        if intersects(left, right)
    ]
    assert_rows(
        find_intersecting_boxes(table(spark, BOXES_SCHEMA, boxes), "box").select(
            "first", "second"
        ),
        expected,
    )


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where two thirds of the rows share one hot key, and half of those share one timestamp."""
    rng = random.Random(2)
    rows = [
        (
            "hot" if row_id % 3 else f"k{row_id % 200}",
            500 if row_id % 3 == 1 else rng.randrange(1000),
            row_id,
            value,
        )
        for row_id in range(3000)
        for value in [rng.choice([None, -5, 1, 7])]
    ]
    return table(spark, "key string, at long, id long, value long", rows)


def test_only_hot_groups_are_split_and_split_count_is_bounded(skewed):
    splits = find_split_points(skewed, ["key"], ["at", "id"], band_rows=50)
    assert 3 < len(splits.points) <= max_band_count(skewed)
    assert_rows(skewed.filter(splits.is_hot).select("key").distinct(), [("hot",)])
    assert not find_split_points(skewed, ["key"], ["at", "id"]).points


@pytest.mark.parametrize("band_rows", [50, 10**6])
@pytest.mark.parametrize("earlier_only", [False, True])
def test_running_aggregates_match_window_functions(skewed, band_rows, earlier_only):
    order_cols = ["at", "id"] if earlier_only else ["at"]
    window = Window.partitionBy("key").orderBy(order_cols)
    window_frame = (
        window.rowsBetween(Window.unboundedPreceding, -1) if earlier_only else window
    )
    expected_df = skewed.withColumns(
        {
            "sum": F.sum("value").over(window_frame),
            "max": F.max("id").over(window_frame),
        }
    )
    aggregates = {"sum": running_sum("value"), "max": running_max("id")}
    assert_rows(
        with_running_aggregates(
            skewed, ["key"], order_cols, aggregates, earlier_only, "id", band_rows
        ),
        collect_sorted_rows(expected_df),
    )


def test_tied_rows_of_hot_group_are_spread_across_partitions(spark, skewed):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = with_running_aggregates(
            skewed.repartition(12, "id"),
            ["key"],
            ["at"],
            {"sum": running_sum("value")},
            band_rows=50,
        )
        rows = result_df.select(
            "key", "at", "sum", spark_partition_id().alias("task")
        ).collect()
    assert len({row.task for row in rows if (row.key, row.at) == ("hot", 500)}) > 2


def test_global_row_numbers_are_consecutive_across_bands(skewed):
    numbered_df = with_global_running_aggregates(
        skewed, ["key", "id"], {"place": running_sum(lit(1))}
    )
    sorted_rows = collect_sorted_rows(skewed.select("key", "id"))
    assert_rows(
        numbered_df.select("place", "key", "id"),
        [(row_number, *row) for row_number, row in enumerate(sorted_rows, 1)],
    )


@pytest.mark.parametrize("scan_rows", [100, 10**6])
def test_covering_writes_match_sequential_replay(skewed, scan_rows):
    events_df = skewed.drop("value")
    ttls = [37, 250]
    expected = []
    for ttl in ttls:
        last_write = {}
        for key, event_time, event_id in collect_sorted_rows(events_df):
            if key not in last_write or event_time >= last_write[key][0] + ttl:
                last_write[key] = (event_time, event_id)
            expected.append((key, event_time, event_id, ttl, *last_write[key]))
    with_duplicates_df = events_df.union(events_df.filter("id % 7 = 0"))
    assert_rows(
        with_covering_write(with_duplicates_df, ["key"], ttls, scan_rows), expected
    )


def test_heavily_duplicated_event_is_deduplicated_before_scan(spark):
    duplicates_df = (
        spark.range(5000)
        .selectExpr("'key' AS key", "7L AS at", "1L AS id")
        .repartition(4)
    )
    assert find_split_points(duplicates_df, ["key"], [], band_rows=500).points
    assert_rows(
        with_covering_write(duplicates_df, ["key"], [10], scan_rows=500),
        [("key", 7, 1, 10, 7, 1)],
    )


def test_ttl_must_be_positive(skewed):
    with pytest.raises(ValueError, match="positive"):
        with_covering_write(skewed, ["key"], [0])


@pytest.mark.parametrize("bracket_rows", [5, 10**6])
def test_exact_quantiles_match_numpy(spark, bracket_rows):
    rng = np.random.default_rng(3)
    groups = {
        "wide": np.append(
            rng.normal(0, 1, 400) * 10.0 ** rng.integers(-9, 9, 400), [0.0] * 30
        ),
        "narrow": 1 + rng.random(500) * 1e-7,
        "tied": np.repeat([1.0, 2.0], 50),
        "single": np.array([4.0]),
    }
    rows = [
        (key, value, 1 + i % 3)
        for key, values in groups.items()
        for i, value in enumerate(values.tolist())
    ]
    quantiles = {"low": 0.0, "p25": 0.25, "p50": 0.5, "p95": 0.95, "high": 1.0}
    samples_df = table(
        spark, "key string, value double, weight long", [*rows, ("void", None, 1)]
    )
    expanded_groups = {
        key: np.repeat(values, 1 + np.arange(len(values)) % 3)
        for key, values in groups.items()
    }
    assert_rows(
        exact_quantiles(
            samples_df, ["key"], "value", quantiles, "weight", bracket_rows
        ),
        [
            (key, len(values), *np.quantile(values, list(quantiles.values())).tolist())
            for key, values in expanded_groups.items()
        ],
    )


@pytest.mark.parametrize("task_edges", [150, 10**6])
def test_long_chains_and_stars_form_single_components(spark, task_edges):
    nodes = list(range(1500))
    random.Random(4).shuffle(nodes)
    chain = nodes[:1000]
    star = nodes[1000:1498]
    pair = nodes[1498:]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((star[0], leaf) for leaf in star[1:]),
        tuple(pair),
        tuple(pair),
    ]
    nodes_by_component = defaultdict(list)
    for node, component in collect_sorted_rows(
        connected_components(
            table(spark, "a long, b long", edges), col("b"), task_edges
        )
    ):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == sorted(
        map(sorted, [chain, star, pair])
    )


def test_spans_within_max_gap_are_merged(spark):
    spans = [
        ("a", -3, -3, 1),
        ("a", 7, 50, 2),
        ("a", 20, 21, 1),
        ("a", 60, 60, 1),
        ("a", 71, 71, 4),
        ("b", 65, 65, 1),
    ]
    merged_df = merge_spans(
        table(spark, "key string, start long, end long, n long", spans), ["key"], 10
    )
    assert_rows(merged_df, [("a", -3, 60, 5), ("a", 71, 71, 4), ("b", 65, 65, 1)])


def test_lookup_uses_skew_join_when_joining_hot_key_to_its_aggregate(spark):
    skewed_df = spark.range(40_000, numPartitions=8).selectExpr(
        "if(id % 9 > 0, -1, id) AS key", "id"
    )
    low_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, low_threshold_conf):
        joined_df = (
            lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
            .groupBy("key")
            .max("id", "count")
        )
        joined_df.collect()
        assert "skew=true" in get_physical_plan(joined_df)


def test_table_is_broadcast_only_within_size_limit(skewed):
    keys_df = skewed.select("key").distinct()
    assert "BroadcastHashJoin" in get_physical_plan(
        skewed.join(broadcast_if_small(keys_df), "key")
    )
    assert "BroadcastHashJoin" not in get_physical_plan(
        skewed.join(broadcast_if_small(keys_df, limit=100), "key")
    )


def test_materialize_with_metrics_keeps_session_serializable(spark):
    for row_count, max_id in [(5, 4), (0, None)]:
        materialized_df, metrics = materialize_with_metrics(
            spark.range(row_count).distinct(), rows=count("*"), largest=F.max("id")
        )
        assert (materialized_df.count(), metrics) == (
            row_count,
            {"rows": row_count, "largest": max_id},
        )
    java_io = spark._jvm.java.io
    java_io.ObjectOutputStream(java_io.ByteArrayOutputStream()).writeObject(
        spark._jsparkSession
    )


def test_get_checkpoint_dir_returns_configured_directory(spark):
    assert get_checkpoint_dir(spark) == spark.conf.get("spark.checkpoint.dir")


def test_overlap_group_reduces_to_few_boxes_covering_same_points(spark):
    jittered_bounds = np.random.default_rng(9).random((2000, 4)) / 10 + [
        0.1,
        0.8,
        0.1,
        0.8,
    ]
    boxes_df = table(
        spark,
        BOXES_SCHEMA,
        [(box_id, *box) for box_id, box in enumerate(jittered_bounds.tolist())],
    )
    grouped_df = with_overlap_group(boxes_df, "box")
    covering_boxes = np.array(
        collect_sorted_rows(get_covering_boxes(grouped_df, "box"))
    )[:, 1:]
    assert_rows(grouped_df.select("pile").distinct(), [(0,)])
    assert len(covering_boxes) < 60
    for _, south, north, west, east in collect_sorted_rows(boxes_df):
        for latitude, longitude in product((south, north), (west, east)):
            assert (
                (
                    (covering_boxes - [latitude, latitude, longitude, longitude])
                    * [1, -1, 1, -1]
                    <= 0
                )
                .all(axis=1)
                .any()
            )
