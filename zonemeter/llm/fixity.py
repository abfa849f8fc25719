"""Fixity checks for web archive replicas using Merkle trees.

Each leaf hashes, in order, the records that start in one byte range of a file, and each internal node hashes its
children in order. All replicas use the same ranges, so their trees stay aligned however the records changed.
An audit compares the roots of each file and then descends only into nodes that differ.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    lit,
    lower,
    lpad,
    sha2,
    struct,
    unhex,
    when,
)

from zonemeter.llm.storage import stored, materialize_for_joins
from zonemeter.llm.warc import RECORD_SCHEMA
from zonemeter.plans.joins import lookup

_TREE_KEYS = ["replica", "file"]


@dataclass(frozen=True)
class MerkleForest:
    """One Merkle tree per replica and file, with ``levels`` ordered from leaves to roots.

    Each level has ``replica``, ``file``, ``node`` and ``digest``, plus the subtree's total ``records`` and ``bytes``.
    """

    records: DataFrame
    levels: list[DataFrame]
    leaf_bytes: int
    fan_out: int


def _integer_divide(column: str, divisor: int) -> Column:
    return expr(f"{column} div {divisor}")


def _build_parent_level(children: DataFrame, level: int, span: int) -> DataFrame:
    """Hash child nodes into their parents. The level number is included in the hash for domain separation."""
    entry = concat(
        lpad(F.hex("node"), 16, "0"), lit(":"), coalesce(F.hex("digest"), lit(""))
    )
    hash_input = concat_ws(",", lit(level), array_sort(collect_list(entry)))
    parents = children.groupBy(
        *_TREE_KEYS, _integer_divide("node", span).alias("parent")
    ).agg(
        unhex(sha2(hash_input, 256)).alias("digest"),
        F.sum("records").alias("records"),
        F.sum("bytes").alias("bytes"),
    )
    return parents.withColumnRenamed("parent", "node")


def build_forest(
    records: DataFrame, leaf_bytes: int = 1 << 16, fan_out: int = 32
) -> MerkleForest:
    """Build Merkle trees from the output of ``read_record_digests``. The longest file determines their height.

    Each aggregation group is bounded by one leaf's records or one node's children, regardless of file size. Rows
    with a null replica, file or offset are dropped, other columns are ignored, and duplicate rows count once.
    """
    if leaf_bytes < 1 or fan_out < 2:
        raise ValueError(
            "a leaf must cover at least one byte, and a node have room for two children"
        )
    records = stored(
        records.select(*RECORD_SCHEMA.names)
        .dropna(subset=[*_TREE_KEYS, "offset"])
        .distinct()
    )
    last_node = (records.agg(F.max("offset")).first()[0] or 0) // leaf_bytes
    entries = records.select(
        *_TREE_KEYS,
        col("offset").alias("node"),
        "digest",
        lit(1).alias("records"),
        col("length").alias("bytes"),
    )
    levels = [stored(_build_parent_level(entries, 0, leaf_bytes))]
    while last_node:
        levels.append(stored(_build_parent_level(levels[-1], len(levels), fan_out)))
        last_node //= fan_out
    return MerkleForest(records, levels, leaf_bytes, fan_out)


def _join_expected_and_found(
    expected: DataFrame, found: DataFrame, *keys: str
) -> DataFrame:
    """Full outer join the trusted replica's rows with those of the audited replicas, in a single shuffle."""
    combined = expected.withColumnRenamed("found", "expected").unionByName(
        found, allowMissingColumns=True
    )
    return combined.groupBy(*_TREE_KEYS, *keys).agg(
        *(F.max(side).alias(side) for side in ("expected", "found"))
    )


def _find_mismatches(
    df: DataFrame,
    parents: DataFrame,
    trusted_replica: str,
    position_col: str,
    span: int,
) -> DataFrame:
    """Return the positions under the ``parents`` nodes whose digests differ from the trusted replica's."""
    details = struct(
        *(name for name in df.columns if name not in (*_TREE_KEYS, position_col))
    ).alias("found")
    children = df.select(
        *_TREE_KEYS,
        position_col,
        details,
        _integer_divide(position_col, span).alias("parent"),
    )
    parents = parents.select(*_TREE_KEYS, col("node").alias("parent"))
    expected = (
        children.filter(col("replica") == trusted_replica)
        .drop("replica")
        .join(parents, ["file", "parent"])
    )
    return _join_expected_and_found(
        expected, children.join(parents, [*_TREE_KEYS, "parent"]), position_col
    ).filter(_digests_differ())


def _digests_differ() -> Column:
    return ~col("expected.digest").eqNullSafe(col("found.digest"))


def _state() -> Column:
    missing_or_extra = when(col("found").isNull(), "missing").when(
        col("expected").isNull(), "extra"
    )
    return missing_or_extra.when(_digests_differ(), "altered").otherwise("intact")


def compare_roots(
    forest: MerkleForest, trusted_replica: str, other_replicas: list[str]
) -> DataFrame:
    """Return both root hashes, the ``records`` count and ``file_state`` for each ``file`` and audited ``replica``.

    The state is ``intact``, ``altered``, ``missing`` or ``extra``, relative to the trusted replica.
    """
    roots = forest.levels[-1].select(
        *_TREE_KEYS, struct("digest", "records").alias("found")
    )
    replica_col = explode(lit(other_replicas).cast("array<string>")).alias("replica")
    expected = roots.filter(col("replica") == trusted_replica).select(
        replica_col, "file", "found"
    )
    return _join_expected_and_found(
        expected, roots.filter(col("replica").isin(other_replicas))
    ).select(
        *_TREE_KEYS,
        _state().alias("file_state"),
        lower(F.hex("expected.digest")).alias("expected_root"),
        lower(F.hex("found.digest")).alias("found_root"),
        coalesce("expected.records", "found.records").alias("records"),
    )


def _flag_moved_records(mismatches: DataFrame) -> DataFrame:
    """Detect moved records by digest. Inserting or deleting bytes shifts all later records, so they also mismatch."""

    def min_offset(side: str) -> Column:
        return F.min(when(col(f"{side}.digest") == col("digest"), col("offset"))).alias(
            f"{side}_at"
        )

    both_digests = mismatches.withColumn(
        "digest", explode(array("expected.digest", "found.digest"))
    )
    offsets = materialize_for_joins(
        both_digests.groupBy(*_TREE_KEYS, "digest").agg(
            min_offset("expected"), min_offset("found")
        )
    )
    flagged = mismatches
    for side in ("expected", "found"):
        flagged = flagged.withColumn("digest", col(f"{side}.digest"))
        flagged = lookup(
            flagged, offsets.drop(f"{side}_at"), [*_TREE_KEYS, "digest"], "left"
        )
    unmatched = when(col("expected_at").isNull(), col("found"))
    return flagged.withColumn("found", unmatched).filter(
        col("expected").isNotNull() | col("found").isNotNull()
    )


def locate_corruption(
    forest: MerkleForest, roots: DataFrame, trusted_replica: str
) -> DataFrame:
    """Return one row per ``offset`` where a replica differs from the trusted one, given ``compare_roots`` output.

    ``record_state`` is ``altered``, ``missing``, ``extra``, or ``moved`` if the record is intact but at another
    offset (``found_at``). ``length``, ``record_id`` and ``target_uri`` come from the trusted record, if there is
    one, and identify the bytes to restore. Identical replicas and empty archives give an empty result.
    """
    mismatched_nodes = roots.filter(col("file_state") != "intact").withColumn(
        "node", lit(0).cast("long")
    )
    for level in reversed(forest.levels[:-1]):
        children = _find_mismatches(
            level, mismatched_nodes, trusted_replica, "node", forest.fan_out
        )
        mismatched_nodes = materialize_for_joins(children.select(*_TREE_KEYS, "node"))
    mismatches = stored(
        _find_mismatches(
            forest.records,
            mismatched_nodes,
            trusted_replica,
            "offset",
            forest.leaf_bytes,
        )
    )
    has_moved = col("found_at").isNotNull() & col("found").isNull()
    record = coalesce("expected", "found")
    return _flag_moved_records(mismatches).select(
        *_TREE_KEYS,
        "offset",
        *(record[name].alias(name) for name in ("length", "record_id", "target_uri")),
        when(has_moved, "moved").otherwise(_state()).alias("record_state"),
        "found_at",
    )


def audit_replicas(
    forest: MerkleForest, trusted_replica: str, other_replicas: list[str]
) -> DataFrame:
    """Join ``compare_roots`` with ``locate_corruption``. Intact files get one row with null record columns."""
    roots = materialize_for_joins(
        compare_roots(forest, trusted_replica, other_replicas)
    )
    corrupted = lookup(
        locate_corruption(forest, roots, trusted_replica), roots, _TREE_KEYS
    )
    return roots.filter(col("file_state") == "intact").unionByName(
        corrupted, allowMissingColumns=True
    )
