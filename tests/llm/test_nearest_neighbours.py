import numpy as np
import pytest

from tests.builders import NAN, table
from tests.comparison import assert_rows, collect_sorted_rows
from tests.llm.corpus import with_extra_columns
from zonemeter.llm import nearest_neighbours
from zonemeter.llm.hnsw import Graph
from zonemeter.llm.nearest_neighbours import build_index, search_index

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize("shape", ["even", "clustered", "unequal_lengths", "one_giant"])
def test_hnsw_search_meets_recall_target(shape):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(1500, 32))
    if shape == "clustered":
        points = rng.normal(size=(6, 32))[rng.integers(6, size=1500)] + 0.1 * points
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    if shape == "unequal_lengths":
        points *= rng.lognormal(0, 1, (1500, 1))
    if shape == "one_giant":
        points[700] *= 1e25
    graph = Graph.from_flat(
        points, *Graph.build(points, degree=16, breadth=64, seed=0).flat()
    )
    actual = graph.search(points[-100:], 160)[:, :20]
    exact = np.argsort(-points[-100:] @ points.T)[:, :20]
    assert len(graph.layers) > 1
    assert (
        np.mean(
            [
                np.isin(exact_ids, actual_ids).mean()
                for exact_ids, actual_ids in zip(exact, actual, strict=True)
            ]
        )
        >= 0.95
    )


@pytest.mark.parametrize("nodes", [1, 2, 30, 150])
def test_search_wider_than_graph_returns_each_node_once_in_score_order(nodes):
    points = np.random.default_rng(nodes).normal(size=(nodes, 8))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    actual = Graph.build(points, degree=16, breadth=64, seed=0).search(points, 160)
    assert (np.sort(actual[:, :nodes]) == np.arange(nodes)).all() and (
        actual[:, nodes:] == -1
    ).all()
    assert (
        np.diff(np.take_along_axis(points @ points.T, actual[:, :nodes], axis=1)) < 1e-5
    ).all()


def test_sharded_search_meets_recall_target_with_many_duplicate_vectors(spark):
    points = np.random.default_rng(1).normal(size=(1500, 16))
    points[::3] = points[0]
    vectors_df = table(spark, VECTORS_SCHEMA, enumerate(points.tolist()))
    index_df = build_index(vectors_df, shard_bytes=600 * 640)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    actual = collect_sorted_rows(
        search_index(
            index_df, queries_df, 10, breadth=40, skip_own=True, visit_bytes=40 * 640
        )
    )
    dot_products = (points[::20, None] * points).sum(axis=2)
    dot_products[np.arange(75), np.arange(0, 1500, 20)] = -np.inf
    exact = np.argsort(-dot_products, axis=1, kind="stable")[:, :10]
    assert index_df.count() == 3
    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in range(0, 1500, 20) for rank in range(1, 11)
    ]
    assert np.mean([row[2] in exact[row[0] // 20] for row in actual]) >= 0.95
    assert [row[3] for row in actual] == pytest.approx(
        [dot_products[row[0] // 20, row[2]] for row in actual], rel=1e-12
    )
    assert [row[2] for row in actual[:10]] == exact[0].tolist()


@pytest.mark.parametrize("is_clustered", [True, False])
def test_number_of_probed_cells_adapts_to_recall_target(
    spark, monkeypatch, is_clustered
):
    def spy_run(
        search,
        index,
        queries,
        last_stop,
        original_run=nearest_neighbours._IndexSearch.run,
    ):
        probe_limits.append(last_stop)
        return original_run(search, index, queries, last_stop)

    rng, probe_limits = np.random.default_rng(2), []
    points = (
        rng.normal(size=(2000, 24))
        + 5 * is_clustered * rng.normal(size=(40, 24))[rng.integers(40, size=2000)]
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    points[7] *= 1 if is_clustered else 1e25
    vectors_df = table(spark, VECTORS_SCHEMA, enumerate(points.tolist()))
    monkeypatch.setattr(nearest_neighbours._IndexSearch, "run", spy_run)
    actual = collect_sorted_rows(
        search_index(
            build_index(vectors_df, cell_rows=125),
            vectors_df.filter("vec_id % 2 = 0"),
            10,
        )
    )
    exact = np.argsort(-points @ points.T)[:, :10]
    assert len(actual) == 10_000
    assert (
        np.mean([vec_id in exact[query_id] for query_id, _, vec_id, _ in actual])
        >= 0.95
    )
    assert (probe_limits[-1] < 3) == is_clustered


def test_search_probes_more_cells_until_it_has_enough_neighbours(spark):
    vectors_df = table(
        spark,
        VECTORS_SCHEMA,
        enumerate(np.random.default_rng(3).normal(size=(200, 4)).tolist()),
    )
    neighbours_df = search_index(
        build_index(vectors_df, cell_rows=40),
        vectors_df.limit(3),
        500,
        skip_own=True,
        coverage=0,
    )
    assert neighbours_df.count() == 3 * 199


def test_search_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, -1.0]),
        (4, [-1e200, 0.0]),
        (5, [1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [NAN, 1.0],
        [float("inf"), 1.0],
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])]
    vectors_df = with_extra_columns(
        table(spark, VECTORS_SCHEMA, rows), "shard", "block", "dimensions", "score"
    )
    neighbours_df = search_index(
        build_index(vectors_df),
        vectors_df.filter("vec_id NOT IN (2, 3, 4)"),
        20,
        skip_own=True,
    )
    assert_rows(neighbours_df, [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1e200)])


def test_empty_index_returns_no_neighbours(spark):
    assert_rows(
        search_index(
            build_index(table(spark, VECTORS_SCHEMA, [])),
            table(spark, VECTORS_SCHEMA, [(1, [1.0])]),
            5,
        ),
        [],
    )
