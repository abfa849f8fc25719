"""Near-duplicate detection using SuperMinHash signatures, LSH banding, exact verification and union-find.

1. Documents with the same shingle set are collapsed into one node, so exact duplicates add no further cost.
2. Nodes whose signatures match in a band share a bucket, whose leader is its smallest node id. Buckets with the
   same leader form a candidate group. Each member's text is shuffled once per candidate group, not once per pair.
3. A task compares the full shingle sets of a candidate group and returns only the edges of a spanning forest.
   A group too large for one task is split into blocks, which is enough to resolve a large near-duplicate cluster.
4. Members of a split group are re-bucketed by the shingles that distinguish them from the leader. This loses no
   edges and breaks up large groups that only share a passage. Buckets that still span several components are
   compared block against block, skipping pairs within their largest component.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from zonemeter.llm.shingles import (
    band_keys,
    shingle_sets,
    find_spanning_links,
    super_min_hash,
    select_prefix_shingles,
)
from zonemeter.llm.storage import stored, materialize_for_joins
from zonemeter.llm.tasks import (
    apply_text_udf,
    batch_by_weight,
    struct_array,
    with_memory_release,
)
from zonemeter.llm.words import chunk_slices
from zonemeter.plans.components import connected_components_by_size
from zonemeter.plans.joins import lookup

# Fixed overhead added to each member's shingle count, so that blocks of short texts also stay small.
_MEMBER_WEIGHT = 256
_VALUES_PER_BATCH = 1 << 17

# Each comparison output row is either an edge from ``a`` to ``b``, or a ``node`` with its ``buckets`` for the next pass.
_COMPARISON_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("a", "b", "node", "weight"), pa.int64()),
        "buckets": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class Likeness:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Texts are split on ASCII whitespace, with only A to Z lower-cased. Two texts match if the Jaccard similarity
    of their sets of ``shingle_words``-word shingles is at least ``similarity``. The number of bands, each with
    ``band_slots`` slots, is chosen so that a pair exactly at the threshold is missed with probability ``miss_rate``.
    A task compares at most about two blocks of ``block_shingles`` shingles.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    band_slots: int = 5
    miss_rate: float = 1e-7
    block_shingles: int = 250_000

    def __post_init__(self):
        if not 0 < self.similarity <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")

    @property
    def threshold(self) -> Fraction:
        return Fraction(self.similarity).limit_denominator(10_000)

    @property
    def bands(self) -> int:
        band_miss_rate = 1 - self.similarity**self.band_slots
        return (
            math.ceil(math.log(self.miss_rate, band_miss_rate)) if band_miss_rate else 1
        )

    def sign(self, texts: pa.Array) -> pa.StructArray:
        sets = shingle_sets(texts, self.shingle_words)
        keys = band_keys(
            super_min_hash(sets, self.bands * self.band_slots), self.band_slots
        )
        return struct_array(
            n_shingles=pa.array(map(len, sets), pa.int64()),
            fingerprint=pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            buckets=pa.array(list(keys), pa.list_(pa.int64())),
        )

    def cells(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[list[dict], list[np.ndarray]]]:
        """Yield the members and shingle sets of each comparison cell. Input rows must be sorted by ``cell``."""
        chunks = (
            batch[rows] for batch in batches for rows in chunk_slices(batch["text"])
        )
        members = (
            member
            for chunk in chunks
            for member in zip(
                chunk.drop_columns("text").to_pylist(),
                shingle_sets(chunk["text"], self.shingle_words),
                strict=True,
            )
        )
        for _, cell in groupby(members, lambda member: member[0]["cell"]):
            rows, sets = zip(*cell, strict=True)
            yield list(rows), list(sets)


def _row_key(doc_id: Column, text: Column) -> Column:
    """Build a key that sorts by id with nulls last, using a text hash to distinguish null or duplicate ids."""
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        xxhash64(text).alias("text_hash"),
    )


def _with_components(nodes: DataFrame, components: DataFrame) -> DataFrame:
    labelled = lookup(nodes.drop("component"), components, ["node"], "left")
    return labelled.withColumn("component", coalesce("component", "node"))


def _build_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Return ``leader``, ``node`` and ``weight`` for nodes that share one of their ``buckets`` with another component."""
    members = nodes.select(
        "node", "component", "weight", explode("buckets").alias("bucket")
    )
    leaders = (
        members.groupBy("bucket")
        .agg(
            F.min("node").alias("leader"),
            (F.min("component") < F.max("component")).alias("is_mixed"),
        )
        .where("is_mixed")
        .select("bucket", "leader")
    )
    return stored(
        lookup(members, materialize_for_joins(leaders), ["bucket"])
        .select("leader", "node", "weight")
        .distinct()
    )


def _count_blocks(weight: Column, config: Likeness) -> Column:
    return ceil(weight / config.block_shingles)


def _assign_block(n_blocks: Column | str) -> Column:
    return pmod(xxhash64("leader", "node"), n_blocks)


def _cell(left_block: Column, right_block: Column) -> Column:
    return array(
        "leader", least(left_block, right_block), greatest(left_block, right_block)
    ).alias("cell")


def _split_into_blocks(candidates: DataFrame, config: Likeness) -> DataFrame:
    """Split candidate groups into single-block comparison cells, replicating the leader to each of them."""
    sizes = candidates.groupBy("leader").agg(
        _count_blocks(F.sum("weight"), config).alias("blocks")
    )
    oversized = materialize_for_joins(sizes.where(col("blocks") > 1))
    all_blocks = sequence(lit(0).cast("long"), col("blocks") - 1)
    target_blocks = when(col("node") == col("leader"), all_blocks).otherwise(
        array(_assign_block("blocks"))
    )
    assigned = (
        lookup(candidates, oversized, ["leader"], "left")
        .fillna(1)
        .withColumn("block", explode(target_blocks))
    )
    block = col("block")
    is_split = col("blocks") > 1
    return assigned.select(
        _cell(block, block),
        "node",
        col("node").alias("component"),
        is_split.alias("is_cut"),
    )


def _build_block_pairs(candidates: DataFrame, config: Likeness) -> DataFrame:
    """Build cells covering every pair in a candidate group, except pairs within its largest component by weight."""
    components = candidates.groupBy("leader", "component").agg(
        F.sum("weight").alias("weight")
    )
    sizes = components.groupBy("leader").agg(
        F.max(struct("weight", "component"))["component"].alias("heaviest"),
        _count_blocks(F.max("weight"), config).alias("inner"),
        _count_blocks(F.sum("weight") - F.max("weight"), config).alias("outer"),
    )
    in_largest = col("component") == col("heaviest")
    n_outer = col("outer")
    block = when(in_largest, n_outer + _assign_block("inner")).otherwise(
        _assign_block(n_outer)
    )
    n_partners = when(in_largest, n_outer).otherwise(n_outer + col("inner"))
    partner = explode(sequence(lit(0), n_partners - 1))
    assigned = lookup(candidates, materialize_for_joins(sizes), ["leader"]).withColumn(
        "partner", partner
    )
    return assigned.select(
        _cell(block, col("partner")), "node", "component", lit(False).alias("is_cut")
    )


def _compare_members(
    members: list[dict], sets: list[np.ndarray], threshold: Fraction
) -> Iterator[dict]:
    for i, j in find_spanning_links(
        sets, np.array([member["component"] for member in members]), threshold
    ):
        yield {"a": members[i]["node"], "b": members[j]["node"]}
    if (leader := members[0])["is_cut"]:
        for member, shingles in zip(members, sets, strict=True):
            buckets = (
                select_prefix_shingles(shingles, sets[0], threshold).view(np.int64)
                ^ leader["node"]
            )
            yield {
                "node": member["node"],
                "weight": len(shingles) + _MEMBER_WEIGHT,
                "buckets": buckets,
            }


def _compare_candidates(
    cells: DataFrame, texts: DataFrame, config: Likeness
) -> DataFrame:
    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = (
            row
            for cell in config.cells(batches)
            for row in _compare_members(*cell, config.threshold)
        )
        for rows in batch_by_weight(
            results,
            lambda row: len(_COMPARISON_SCHEMA) + len(row.get("buckets", ())),
            _VALUES_PER_BATCH,
        ):
            yield pa.RecordBatch.from_pylist(rows, _COMPARISON_SCHEMA)

    partitioned = (
        lookup(cells, texts, ["node"])
        .repartition("cell")
        .sortWithinPartitions("cell", "node")
    )
    return stored(
        partitioned.mapInArrow(
            with_memory_release(compare_partition),
            from_arrow_schema(_COMPARISON_SCHEMA),
        )
    )


def _find_components(nodes: DataFrame, rows: DataFrame, config: Likeness) -> DataFrame:
    """Return the connected ``component`` of every ``node`` that has at least one edge."""

    def compute_components(results: DataFrame) -> DataFrame:
        return materialize_for_joins(
            connected_components_by_size(results.select("a", "b").dropna())
        )

    candidates = _build_candidate_groups(nodes.withColumn("component", col("node")))
    candidate_keys = materialize_for_joins(
        nodes.join(candidates, "node", "left_semi").select("identity", "node")
    )
    texts = stored(
        lookup(rows, candidate_keys, ["identity"])
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    results = _compare_candidates(_split_into_blocks(candidates, config), texts, config)
    components = compute_components(results)
    unresolved = results.where(col("node").isNotNull())
    if unresolved.isEmpty():
        return components
    rebucketed = _with_components(
        _build_candidate_groups(_with_components(unresolved, components)), components
    )
    return compute_components(
        results.union(
            _compare_candidates(_build_block_pairs(rebucketed, config), texts, config)
        )
    )


def _assign_duplicate_groups(docs: DataFrame, config: Likeness) -> DataFrame:
    """Return each row's key (``identity``) and ``n_shingles``, with its group's smallest key (``first``) and ``size``."""
    rows = docs.select(_row_key(col("doc_id"), col("text")).alias("identity"), "text")
    signature = apply_text_udf(
        config.sign,
        "struct<n_shingles: long, fingerprint: binary, buckets: array<long>>",
    )
    signatures = stored(
        rows.select("identity", signature.alias("signature")).select(
            "identity", "signature.*"
        )
    )
    nodes = stored(
        signatures.where(col("n_shingles") > 0)
        .groupBy("fingerprint")
        .agg(
            F.min("identity").alias("identity"),
            count("*").alias("copies"),
            first(col("n_shingles") + _MEMBER_WEIGHT).alias("weight"),
            first("buckets").alias("buckets"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    labelled = _with_components(nodes, _find_components(nodes, rows, config))
    groups = labelled.groupBy("component").agg(
        F.min("identity").alias("first"), F.sum("copies").alias("size")
    )
    duplicate_nodes = lookup(
        labelled, materialize_for_joins(groups.where(col("size") > 1)), ["component"]
    )
    grouped = lookup(
        signatures,
        materialize_for_joins(duplicate_nodes.select("fingerprint", "first", "size")),
        ["fingerprint"],
        "left",
    )
    return grouped.select(
        "identity", "n_shingles", coalesce("first", "identity").alias("first"), "size"
    ).fillna(1)


def group_near_duplicates(docs: DataFrame, config: Likeness | None = None) -> DataFrame:
    """Assign each row of ``docs`` (``doc_id``, ``text``) to a near-duplicate group.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``group_size``. ``component_id`` is the smallest
    id in the connected component, and ``kept`` flags the document with that id. It is null only if every id in the
    component is null. A text shorter than a shingle is treated as a single shingle, a null or blank text matches
    nothing, and long texts are not truncated. Each row is compared by its own text and returned exactly once, even
    if its id is duplicated. Other columns are ignored, and empty input gives empty output.
    """
    return _assign_duplicate_groups(docs, config or Likeness()).select(
        "identity.doc_id",
        "n_shingles",
        col("first.doc_id").alias("component_id"),
        col("identity.doc_id").eqNullSafe(col("first.doc_id")).alias("kept"),
        col("size").alias("group_size"),
    )


def drop_near_duplicates(docs: DataFrame, config: Likeness | None = None) -> DataFrame:
    """Deduplicate ``docs`` to one row with the smallest id per ``group_near_duplicates`` group, keeping all columns."""
    key_counts = (
        _assign_duplicate_groups(docs, config or Likeness())
        .where(col("size") > 1)
        .groupBy("identity", "first")
        .count()
    )
    is_first = col("identity") == col("first")
    duplicates = key_counts.where(~is_first | (col("count") > 1))
    duplicate_keys = materialize_for_joins(
        duplicates.select("identity", is_first.alias("is_first"))
    )
    rows = docs.select(
        struct("*").alias("row"), _row_key(col("doc_id"), col("text")).alias("identity")
    )
    unique_rows = lookup(rows, duplicate_keys, ["identity"], "left_anti").select(
        "row.*"
    )
    repeated_first_keys = duplicate_keys.where("is_first")
    if repeated_first_keys.isEmpty():
        return unique_rows
    return unique_rows.union(
        lookup(rows, repeated_first_keys, ["identity"])
        .dropDuplicates(["identity"])
        .select("row.*")
    )
