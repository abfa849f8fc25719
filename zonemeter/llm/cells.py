"""Cluster vectors into cells by cosine similarity, using spherical k-means on a bounded sample."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64

from zonemeter.llm.hnsw import max_abs_normalize

# The approximate total number of vector components to sample, and the minimum number of sampled vectors per cell.
SAMPLE_VALUES, _SAMPLES_PER_CELL = 1 << 22, 32

_KMEANS_ITERATIONS = 8
_MAX_DOT_PRODUCTS_PER_BATCH = 1 << 22


def to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a matrix with one row per vector."""
    return (
        pa.chunked_array(embeddings)
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(embeddings), -1)
    )


def group_by_dimensions(
    embeddings: pa.Array,
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each dimensionality to the row indices and max-abs normalized values of its vectors."""
    lengths = embeddings.value_lengths().to_numpy()
    indices_by_length = {
        int(length): np.flatnonzero(lengths == length) for length in np.unique(lengths)
    }
    return {
        length: (indices, max_abs_normalize(to_matrix(embeddings.take(indices))))
        for length, indices in indices_by_length.items()
    }


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(np.float32).tiny
    )


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.array_split(
        vectors, len(vectors) * len(centroids) // _MAX_DOT_PRODUCTS_PER_BATCH + 1
    )
    return np.concatenate([(batch @ centroids.T).argmax(axis=1) for batch in batches])


def _k_means(vectors: np.ndarray, num_cells: int) -> np.ndarray:
    """Run spherical k-means, using the first vectors as initial centroids. The input must be in random order."""
    points = _l2_normalize(vectors)
    centroids = points[:num_cells]
    for _ in range(_KMEANS_ITERATIONS):
        _, labels = np.unique(
            _find_nearest_centroids(points, centroids), return_inverse=True
        )
        centroids = _l2_normalize(
            np.stack(
                [np.bincount(labels, axis) for axis in points.T],
                axis=1,
                dtype=np.float32,
            )
        )
    return centroids


def fit_centroids(
    vectors: DataFrame, rows_per_cell: int, seed: int
) -> dict[int, np.ndarray]:
    """Fit centroids for each ``dimensions`` value with enough vectors for several cells of about ``rows_per_cell``.

    The centroid count is capped at a fraction of the sample, which bounds the result size. Past that cap, cells grow.
    """
    sample_fraction = min(
        1.0, SAMPLE_VALUES / (vectors.agg(F.sum("dimensions")).first()[0] or 1)
    )
    sample_key = F.abs(xxhash64(lit(seed), "vec_id", "embedding") / 2.0**63).alias(
        "lot"
    )
    sample = (
        vectors.select("embedding", sample_key)
        .filter(col("lot") <= sample_fraction)
        .toArrow()
        .sort_by("lot")
    )
    return {
        dimensions: _k_means(normalized, num_cells)
        for dimensions, (indices, normalized) in group_by_dimensions(
            sample["embedding"].combine_chunks()
        ).items()
        if (
            num_cells := min(
                round(len(indices) / sample_fraction / rows_per_cell),
                len(indices) // _SAMPLES_PER_CELL,
            )
        )
        > 1
    }


def with_cell(
    vectors: DataFrame, get_centroids: Callable[[], dict[int, np.ndarray]]
) -> DataFrame:
    """Add a ``cell`` column: the index of the nearest centroid, or 0 if that dimensionality has no centroids."""

    @arrow_udf("long")
    def nearest_centroid(embeddings: pa.Array) -> pa.Array:
        cell_ids = np.zeros(len(embeddings), np.int64)
        for dimensions, (indices, normalized) in group_by_dimensions(
            embeddings
        ).items():
            if dimensions in get_centroids():
                cell_ids[indices] = _find_nearest_centroids(
                    normalized, get_centroids()[dimensions]
                )
        return pa.array(cell_ids)

    return vectors.withColumn("cell", nearest_centroid("embedding"))
