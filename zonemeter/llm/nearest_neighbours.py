"""Approximate nearest neighbour search by inner product, using one HNSW graph per shard.

The index is a table with one row per shard, storing vectors and neighbours as flat binary arrays. A shard is a cell (a
cluster of vectors with similar directions), or a random split of an oversized cell. A query probes the cells with the
nearest centroids, and the number of probes is calibrated on a sample of the queries. Candidates from each graph are
rescored exactly, and the per-shard top-k results are merged.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    desc,
    exists,
    explode,
    forall,
    length,
    lit,
    percentile,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from zonemeter.llm.arrays import lengths_to_offsets, concat_ranges
from zonemeter.llm.cells import to_matrix, group_by_dimensions, fit_centroids, with_cell
from zonemeter.llm.hnsw import Graph
from zonemeter.llm.storage import stored
from zonemeter.llm.tasks import share, get_shuffle_partitions
from zonemeter.plans.joins import lookup
from zonemeter.plans.lineage import materialize

SHARD_BYTES = 32 << 20

# Number of sample queries that probe every cell, to estimate how many of the nearest cells hold a query's neighbours.
_SAMPLE_QUERIES = 256
_QUERY_BATCH_SIZE = 2048
_CELL = ["dimensions", "cell"]
_SHARD = ["dimensions", "cell", "shard"]
_ARRAY_DTYPES = {
    "vectors": "<f8",
    "vec_ids": "<i8",
    "id_bounds": "<i8",
    "neighbours": "<i4",
    "layer_sizes": "<i8",
}
_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "stop": pa.int32(),
    }
)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return typed_df.where(is_valid).withColumn("dimensions", size("embedding"))


def _count_required_parts(part_bytes: int) -> Column:
    """Return an aggregate for the number of parts a group of vectors needs, including per-vector graph overhead."""
    return ceil(F.sum(8 * col("dimensions") + 512) / part_bytes)


def build_index(
    vectors: DataFrame,
    path: str | None = None,
    cell_rows: int = 8192,
    shard_bytes: int = SHARD_BYTES,
    degree: int = 16,
    breadth: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Index all ``vectors`` (``vec_id``, ``embedding``) and store the index as Parquet, at ``path`` if one is given.

    Centroids are fitted on a sample of ``cells.SAMPLE_VALUES`` components, targeting about ``cell_rows`` rows per cell.
    Each task holds one shard of at most about ``shard_bytes``. ``degree`` and ``breadth`` are the HNSW parameters M and
    efConstruction. Identical vectors share a node, so a search cannot get stuck among duplicates.

    Rows are dropped if their id is null, or their vector is null, empty, zero, or has a null or non-finite component.
    Duplicate rows are indexed once, other columns are ignored, and empty input produces an empty index.
    """
    if degree < 2:
        raise ValueError("a node needs at least two neighbours")
    valid_df = materialize(_filter_valid_vectors(vectors).distinct())
    get_centroids = share(
        vectors.sparkSession, fit_centroids(valid_df, cell_rows, seed)
    )

    def build_shard(rows: pa.Table) -> pa.Table:
        unique_vectors, nodes = np.unique(
            to_matrix(rows["embedding"]), axis=0, return_inverse=True
        )
        permutation = np.random.default_rng(seed).permutation(len(unique_vectors))
        points = unique_vectors[permutation]
        nodes = np.argsort(permutation)[nodes.ravel()]
        ids = rows["vec_id"].to_numpy()
        graph = Graph.build(points, degree, breadth, seed)
        arrays = (
            points,
            ids[np.lexsort([ids, nodes])],
            lengths_to_offsets(np.bincount(nodes)),
            *graph.flat(),
        )
        serialized = {
            name: [np.asarray(data, _ARRAY_DTYPES[name]).tobytes()]
            for name, data in zip(_ARRAY_DTYPES, arrays, strict=True)
        }
        dimensions, cell = (rows[name][0].as_py() for name in _CELL)
        centroid = (
            get_centroids()[dimensions][cell].tobytes()
            if dimensions in get_centroids()
            else b""
        )
        return pa.table(
            {name: rows[name][:1] for name in _SHARD}
            | {"rows": [len(rows)], "centre": [centroid]}
            | serialized
        )

    assigned_df = materialize(with_cell(valid_df, get_centroids))
    shard_counts_df = assigned_df.groupBy(_CELL).agg(
        _count_required_parts(shard_bytes).alias("shards")
    )
    shard_id = pmod(xxhash64(lit(seed), "vec_id", "embedding"), "shards")
    sharded_df = (
        lookup(assigned_df, shard_counts_df, _CELL)
        .withColumn("shard", shard_id)
        .repartition(get_shuffle_partitions(vectors), *_SHARD)
    )
    ddl_fields = [
        "dimensions int, cell long, shard long, rows long",
        *(f"{name} binary" for name in ("centre", *_ARRAY_DTYPES)),
    ]
    return stored(
        sharded_df.groupBy(_SHARD).applyInArrow(build_shard, ", ".join(ddl_fields)),
        path,
    )


class _IndexShard:
    def __init__(self, row: pa.Table):
        arrays = {
            name: np.frombuffer(row[name][0].as_py(), dtype)
            for name, dtype in _ARRAY_DTYPES.items()
        }
        points = arrays["vectors"].reshape(-1, row["dimensions"][0].as_py())
        self._graph = Graph.from_flat(
            points, arrays["neighbours"], arrays["layer_sizes"].tolist()
        )
        self._axes = np.ascontiguousarray(points.T)
        self._ids = arrays["vec_ids"]
        self._bounds = arrays["id_bounds"]

    def search(
        self, queries: pa.Table, k: int, breadth: int, skip_own: bool
    ) -> pa.Table:
        query_vectors = to_matrix(queries["embedding"])
        query_ids = queries["vec_id"].to_numpy()
        id_offsets = self._bounds
        candidates = self._graph.search(query_vectors, max(breadth, k + 1))

        # Sum in dimension order so that identical vectors get exactly the same score in every shard.
        scores = np.zeros(candidates.shape)
        for query_components, point_components in zip(
            query_vectors.T, self._axes, strict=True
        ):
            scores += query_components[:, None] * point_components[candidates]
        scores[candidates < 0] = -np.inf
        rows, columns = np.nonzero(
            (candidates >= 0) & ~(scores < np.sort(scores, axis=1)[:, [-k - 1]])
        )
        nodes = candidates[rows, columns]
        id_counts = np.minimum(id_offsets[nodes + 1] - id_offsets[nodes], k + 1)
        ids = self._ids[concat_ranges(id_offsets[nodes], id_counts)]
        scores = np.repeat(scores[rows, columns], id_counts)
        rows = np.repeat(rows, id_counts)
        order = np.lexsort([ids, -scores, rows])
        if skip_own:
            order = order[(ids != query_ids[rows])[order]]
        top_k = order[
            np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) < k
        ]
        matched_queries = queries.select(["vec_id", "stop"]).take(rows[top_k])
        return pa.table(
            [
                matched_queries["vec_id"],
                ids[top_k],
                scores[top_k],
                matched_queries["stop"],
            ],
            schema=_RESULT_SCHEMA,
        )


def _collect_cell_centroids(index: DataFrame) -> dict[int, list[np.ndarray]]:
    """Collect the ids, sizes and centroids of cells that have a centroid, at most as many as ``fit_centroids`` gave."""
    cells = {}
    for row in sorted(
        index.where(length("centre") > 0)
        .groupBy(*_CELL, "centre")
        .sum("rows")
        .collect()
    ):
        cells.setdefault(row.dimensions, []).append(
            (row.cell, row[-1], np.frombuffer(row.centre, np.float32))
        )
    return {
        dimensions: list(map(np.array, zip(*rows, strict=True)))
        for dimensions, rows in cells.items()
    }


@dataclass(frozen=True)
class _IndexSearch:
    k: int
    breadth: int
    skip_own: bool
    visit_bytes: int
    cell_map: Callable[[], dict[int, list[np.ndarray]]]

    def _itineraries(self, embeddings: pa.Array, max_probe_rank: float) -> pa.Array:
        """Return each query's cells to probe, nearest first, going past ``max_probe_rank`` if they hold too few rows."""
        probe_lists = [[0]] * len(embeddings)
        for dimensions, (rows, directions) in group_by_dimensions(embeddings).items():
            if dimensions in self.cell_map():
                cells, sizes, centroids = self.cell_map()[dimensions]
                for row, direction in zip(rows, directions, strict=True):
                    order = np.argsort(-(centroids @ direction), kind="stable")
                    required_rank = np.searchsorted(np.cumsum(sizes[order]), self.k + 1)
                    probe_lists[row] = cells[
                        order[
                            np.arange(len(order)) <= max(max_probe_rank, required_rank)
                        ]
                    ]
        return pa.array(probe_lists, pa.list_(pa.int64()))

    def _visit(self, shard: pa.Table, queries: pa.Table) -> pa.Table:
        index_shard = _IndexShard(shard)
        batches = (
            queries.slice(start, _QUERY_BATCH_SIZE)
            for start in range(0, len(queries), _QUERY_BATCH_SIZE)
        )
        results = [
            index_shard.search(batch, self.k, self.breadth, self.skip_own)
            for batch in batches
        ]
        return pa.concat_tables([_RESULT_SCHEMA.empty_table(), *results])

    def run(
        self, index: DataFrame, queries: DataFrame, max_probe_rank: float
    ) -> DataFrame:
        """Return the merged top-k results, where ``stop`` is the probe rank of the cell in which each was found."""

        @arrow_udf("array<long>")
        def select_probe_cells(embeddings: pa.Array) -> pa.Array:
            return self._itineraries(embeddings, max_probe_rank)

        routed_df = materialize(
            queries.withColumn("cells", select_probe_cells("embedding"))
        )
        probes_df = routed_df.select(
            *queries.columns, posexplode("cells").alias("stop", "cell")
        )
        # Salt hot cells, replicating a shard to additional tasks only if its queries exceed visit_bytes.
        salt_counts_df = materialize(
            probes_df.groupBy(_CELL).agg(
                _count_required_parts(self.visit_bytes).alias("turns")
            )
        )
        shards_df = lookup(index, salt_counts_df, _CELL)
        probes_df = lookup(
            probes_df,
            shards_df.select(*(col(name).alias(name) for name in (*_SHARD, "turns"))),
            _CELL,
        )
        salted_dfs = (
            shards_df.withColumn("turn", explode(sequence(lit(0), col("turns") - 1))),
            probes_df.withColumn(
                "turn", pmod(xxhash64("vec_id", "embedding"), "turns")
            ),
        )
        keys = (*_SHARD, "turn")
        schema = from_arrow_schema(_RESULT_SCHEMA)
        shard_groups, query_groups = (
            df.repartition(get_shuffle_partitions(index), *keys).groupBy(*keys)
            for df in salted_dfs
        )
        candidates_df = shard_groups.cogroup(query_groups).applyInArrow(
            lambda shard, rows: self._visit(shard, rows), schema
        )
        merged_df = candidates_df.groupBy("query_id", "vec_id").agg(
            F.max("score").alias("score"), F.min("stop").alias("stop")
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return merged_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score", "stop"
        ).where(col("rank") <= self.k)


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    breadth: int = 160,
    skip_own: bool = False,
    coverage: float = 0.98,
    visit_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours for each query (``vec_id``, ``embedding``).

    The columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the inner product in double precision.
    Ties are broken by the smaller id. ``breadth`` is the HNSW parameter efSearch. ``skip_own`` excludes rows with the
    query's own id. Queries probe as many cells as were needed to find the fraction ``coverage`` of the neighbours for
    a sample of queries: few if the vectors cluster, nearly all if they do not. Each task searches one shard with about
    ``visit_bytes`` of queries.

    Queries that would be invalid for indexing return nothing, and the rest match only vectors of the same dimension.
    Different vectors that share an id, in the queries or the index, are deduplicated by keeping the best score. Empty
    ``queries`` produce an empty result.
    """
    valid_df = materialize(_filter_valid_vectors(queries).distinct())
    cell_map = _collect_cell_centroids(index)
    max_probe_rank = None
    search = _IndexSearch(
        k, breadth, skip_own, visit_bytes, share(index.sparkSession, cell_map)
    )
    if cell_map and coverage < 1:
        routable_df = valid_df.where(col("dimensions").isin(list(cell_map)))
        calibration_df = search.run(
            index,
            routable_df.orderBy(xxhash64("vec_id", "embedding")).limit(_SAMPLE_QUERIES),
            np.inf,
        )
        max_probe_rank = calibration_df.agg(ceil(percentile("stop", coverage))).first()[
            0
        ]
    return search.run(
        index, valid_df, np.inf if max_probe_rank is None else max_probe_rank
    ).drop("stop")
