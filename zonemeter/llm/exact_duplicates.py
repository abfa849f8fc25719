"""Exact duplicates, grouped by a 128-bit hash and confirmed byte by byte, with built-in functions only.

Documents are grouped by the hash alone, so that step shuffles no text. Then the texts of groups with several
members are compared. Each task combines its copies first, so a group of any size sends one text per task. A hash
that turns out to stand for different texts has its group split by their bytes.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    md5,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    shiftright,
    struct,
    unhex,
    when,
    xxhash64,
)

from zonemeter.llm.storage import stored
from zonemeter.plans.joins import broadcast_if_small, lookup
from zonemeter.plans.lineage import (
    with_columns_evaluated_once,
    materialize_with_metrics,
)

ContentHash = Callable[[Column], Column]

# Repeated hashes are noted in a bit set of at most so many 64-bit words, which bounds its broadcast.
_BITMAP_FILTER_WORDS = 1 << 19


def collapse_whitespace(text: Column | str) -> Column:
    """Each run of ASCII white space as one space, and null as the empty text. Lone spaces are not touched."""
    return regexp_replace(
        coalesce(text, lit("")), r"[\x20\x09-\x0D]{2,}+|[\x09-\x0D]", " "
    )


def md5_bytes(content: Column) -> Column:
    return unhex(md5(content))


def _with_content_hash(
    docs: DataFrame, content_hash: ContentHash, payload: Column
) -> DataFrame:
    content = coalesce("text", lit("")).cast("binary")
    rows = docs.select(
        col("doc_id").cast("long"), content.alias("content"), payload.alias("payload")
    )
    return with_columns_evaluated_once(rows, hash=content_hash(col("content")))


def _flag_duplicate_candidates(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """Add ``is_suspect``, true for all rows with a ``repeated`` hash and for a few others, without moving any row."""
    word = (
        shiftright(xxhash64("hash"), 6)
        .bitwiseAND(_BITMAP_FILTER_WORDS - 1)
        .alias("word")
    )
    bit = expr("shiftleft(1L, int(xxhash64(hash) & 63))")
    sieve = broadcast(repeated.groupBy(word).agg(bit_or(bit).alias("bits")))
    is_suspect = coalesce(col("bits").bitwiseAND(bit) != 0, lit(False))
    return (
        rows.select("*", word)
        .join(sieve, "word", "left")
        .select(*rows.columns, is_suspect.alias("is_suspect"))
    )


def _dedup_sort_key(*ties: str) -> Column:
    return struct(col("doc_id").isNull(), "doc_id", *ties)


def _find_duplicate_groups(members: DataFrame, keys: list[str]) -> DataFrame:
    """The groups of several members, with their ``group_size`` and their ``first`` member."""
    groups = members.groupBy(keys).agg(
        count("*").alias("group_size"), F.min(_dedup_sort_key("row")).alias("first")
    )
    return stored(groups.filter(col("group_size") > 1))


def _resolve_duplicates(
    members: DataFrame, repeats: DataFrame, keys: list[str], carry: Sequence[str]
) -> DataFrame:
    is_alone = col("group_size").isNull()
    return lookup(members, repeats, keys, "left").select(
        "doc_id",
        when(is_alone, col("doc_id")).otherwise(col("first.doc_id")).alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (is_alone | (col("row") == col("first.row"))).alias("kept"),
        *(col("payload")[name].alias(name) for name in carry),
    )


def _with_row_id(rows: DataFrame) -> DataFrame:
    return stored(rows.withColumn("row", monotonically_increasing_id()))


def group_exact_duplicates(
    docs: DataFrame, carry: Sequence[str] = (), content_hash: ContentHash = md5_bytes
) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``carry`` columns, for each row of ``docs``.

    Rows form a group if their ``text`` has the same bytes, however long it is; normalize it first for a looser
    likeness. The row with the smallest ``doc_id`` is kept. The result does not depend on the ``content_hash``.

    A null text equals the empty one, and a null id comes after all others. Repeated rows each come back and count
    in the size, and just one of them is kept. Other columns are ignored, and no rows give no rows.
    """
    rows = _with_content_hash(
        docs, content_hash, struct(lit(0), *(f"`{name}`" for name in carry))
    )
    members = _with_row_id(rows.drop("content"))
    repeats = _find_duplicate_groups(members, ["hash"])
    variants = (
        _flag_duplicate_candidates(rows, repeats)
        .filter("is_suspect")
        .select("hash", "content")
        .distinct()
    )
    collided = variants.groupBy("hash").count().filter(col("count") > 1).select("hash")
    collided, seen = materialize_with_metrics(collided, hashes=count("*"))
    if not seen["hashes"]:
        return _resolve_duplicates(members, repeats, ["hash"], carry)
    collided = broadcast_if_small(collided)
    by_bytes = ["hash", "content"]
    confirmed = lookup(members, collided, ["hash"], "left_anti")
    split = _with_row_id(lookup(rows, collided, ["hash"], "left_semi"))
    return _resolve_duplicates(confirmed, repeats, ["hash"], carry).union(
        _resolve_duplicates(
            split, _find_duplicate_groups(split, by_bytes), by_bytes, carry
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, content_hash: ContentHash = md5_bytes
) -> DataFrame:
    """The rows that ``group_exact_duplicates`` keeps, with all their columns unchanged.

    Only rows that may have a copy are shuffled. Of rows that tie in both text and id, any one stays.
    """
    rows = _with_content_hash(docs, content_hash, struct("*"))
    marked = _flag_duplicate_candidates(
        rows, stored(rows.groupBy("hash").count().filter(col("count") > 1))
    )
    suspects = marked.filter("is_suspect").groupBy("hash", "content")
    firsts = suspects.agg(min_by("payload", _dedup_sort_key()).alias("payload"))
    return (
        marked.filter(~col("is_suspect"))
        .select("payload.*")
        .union(firsts.select("payload.*"))
    )
