"""Connected components by iterative graph contraction.

Each task merges the nodes connected by its local edges. A node assigned different roots by two tasks
yields an edge in the next, much smaller graph. Random priorities keep the number of passes logarithmic
even on long chains, and spatially partitioned edges are mostly resolved in the first pass.
"""

import sys
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from zonemeter.plans.joins import lookup
from zonemeter.plans.lineage import materialize

# Maximum number of edges that a task buffers in memory.
MAX_EDGES_PER_TASK = 1_000_000

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _find_component_roots(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the lowest-priority node in its component, using only the given edges."""
    endpoints = pa.concat_arrays(
        [*edges["a"].chunks, *edges["b"].chunks]
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    priority = np.empty(len(endpoints.dictionary), np.int64)
    priority[codes] = np.concatenate(
        [edges["a_priority"].to_numpy(), edges["b_priority"].to_numpy()]
    )
    priority_order = np.argsort(priority)
    a, b = np.split(np.argsort(priority_order)[codes], 2)
    parent = np.arange(len(priority))
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        roots_differ = parent[a] != parent[b]
        a = parent[a[roots_differ]]
        b = parent[b[roots_differ]]
    nodes = endpoints.dictionary.take(priority_order)
    return pa.record_batch({"node": nodes, "root": nodes.take(parent)})


def _find_local_roots(edges: DataFrame, seed: int, edges_per_task: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_task:
                yield _find_component_roots(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield _find_component_roots(pa.Table.from_batches(buffer))

    node_type = edges.schema["a"].dataType.simpleString()
    prioritized_edges = edges.select(
        "a",
        "b",
        *(
            xxhash64(endpoint, lit(seed)).alias(f"{endpoint}_priority")
            for endpoint in "ab"
        ),
    )
    return materialize(
        prioritized_edges.mapInArrow(
            contract_partition, f"node {node_type}, root {node_type}"
        )
    )


def _single_partition_components(
    edges: DataFrame, seed: int, edges_per_task: int
) -> DataFrame:
    return _find_local_roots(edges.coalesce(1), seed, edges_per_task).withColumnRenamed(
        "root", "component"
    )


def connected_components_by_size(
    edges: DataFrame, edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Find connected components, skipping contraction if the edges fit in one task. Edges should be cheap to count."""
    if edges.count() < edges_per_task:
        return _single_partition_components(edges, 0, edges_per_task)
    return connected_components(edges, col("a"), edges_per_task)


def connected_components(
    edges: DataFrame, partition_key: Column, edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``component`` for every endpoint of the edges (``a``, ``b``).

    A component is labelled with an arbitrary member. ``partition_key`` should be equal for nearby
    edges; it affects only performance.
    """
    contractions = []
    edges = edges.repartition(partition_key)
    for seed in count():
        roots = _find_local_roots(edges, seed, edges_per_task)
        assignments = materialize(
            roots.groupBy("node").agg(
                min_by("root", xxhash64("root", lit(seed))).alias("component"),
                (F.min("root") != F.max("root")).alias("disputed"),
            )
        )
        contractions.append(assignments.drop("disputed"))
        if assignments.filter("disputed").isEmpty():
            break
        edges = materialize(
            lookup(roots, assignments.filter("disputed"), ["node"])
            .select(col("root").alias("a"), col("component").alias("b"))
            .filter(col("a") != col("b"))
            .distinct()
        )
        if edges.count() < edges_per_task:
            contractions.append(
                _single_partition_components(edges, seed, edges_per_task)
            )
            break
        edges = (
            edges.union(edges.select("b", "a"))
            .repartition("a")
            .sortWithinPartitions("a")
        )

    labels = contractions.pop()
    for previous_labels in reversed(contractions):
        labels = lookup(
            previous_labels, labels.toDF("component", "merged"), ["component"], "left"
        ).select("node", coalesce("merged", "component").alias("component"))
    return labels
