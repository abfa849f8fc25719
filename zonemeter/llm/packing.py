"""Pack tokenized documents into training sequences using first-fit decreasing bin packing.

A single shuffle hash-partitions the documents into random groups, and each group is tokenized and packed independently.
Random groups have the same length distribution as the whole corpus, so the result is almost as tight as global packing.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    struct,
    when,
    xxhash64,
)

from zonemeter.llm.floods import collapse_hot_keys
from zonemeter.llm.tasks import (
    repartition_by_group,
    count_parts,
    batch_by_weight,
    share,
    with_memory_release,
)
from zonemeter.llm.tokenizing import TOKEN_ID_DTYPE, TextEncoder
from zonemeter.llm.words import chunk_slices

_NUMERIC_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_SEQUENCES_PER_GROUP = 1 << 32
_TOKENS_PER_BATCH = 1 << 19

# Memory overhead of a piece beyond its token ids, measured in tokens.
_ROW_OVERHEAD_TOKENS = 64

# Duplicates of a row are salted across groups if together they would fill 1 / _SKEW_FACTOR of a group.
_SKEW_FACTOR = 8


class _Piece(NamedTuple):
    group: int
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    token_ids: bytes


class CapacityTree:
    """A tournament tree over bins, in which each node holds the maximum remaining capacity in its subtree."""

    def __init__(self, bins: int, capacity: int):
        self._capacity = capacity
        self._leaves = 1 << max(bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._leaves)

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the first bin that fits it, and return the bin index and the item's offset in that bin."""
        remaining, node = self._room, 1
        while node < self._leaves:
            node = 2 * node if remaining[2 * node] >= length else 2 * node + 1
        placement = node - self._leaves, self._capacity - remaining[node]
        remaining[node] -= length
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement


def first_fit_decreasing(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """Return the bin index and offset of each item. Longer items are placed first, with ties in input order."""
    tree = CapacityTree(len(lengths), capacity)
    placements = {
        item: tree.place(lengths[item])
        for item in sorted(range(len(lengths)), key=lambda item: -lengths[item])
    }
    return [placements[item] for item in range(len(lengths))]


def _split_documents(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, capacity: int, end_id: int
) -> Iterator[_Piece]:
    width = TOKEN_ID_DTYPE.itemsize
    end_token = end_id.to_bytes(width, "little")
    for chunk in (
        batch[rows] for batch in batches for rows in chunk_slices(batch["text"])
    ):
        groups = chunk["group"].to_pylist()
        doc_ids = chunk["doc_id"].to_pylist()
        for group, doc_id, text_ids in zip(
            groups, doc_ids, encoder.encode(chunk["text"]), strict=True
        ):
            token_ids = text_ids + end_token
            num_tokens = len(token_ids) // width
            for start in range(0, num_tokens, capacity):
                length = min(capacity, num_tokens - start)
                yield _Piece(
                    group,
                    doc_id,
                    start,
                    length,
                    num_tokens,
                    token_ids[start * width : (start + length) * width],
                )


def _pack_group(
    pieces: Iterator[_Piece], first_sequence_id: int, capacity: int, task_tokens: int
) -> Iterator[dict]:
    for batch in batch_by_weight(
        pieces, lambda piece: piece.length + _ROW_OVERHEAD_TOKENS, task_tokens
    ):
        placements = first_fit_decreasing([piece.length for piece in batch], capacity)
        for piece, (bin_index, offset) in zip(batch, placements, strict=True):
            yield {
                **piece._asdict(),
                "sequence_id": first_sequence_id + bin_index,
                "offset": offset,
            }
        first_sequence_id += max(placements)[0] + 1


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    group_documents: int = 4096,
    task_tokens: int = 8_000_000,
    seed: int = 0,
) -> DataFrame:
    """Tokenize and pack documents (``doc_id``, ``text``), returning one row per piece with its position in a sequence.

    A document consists of its text's tokens followed by ``end_id``. It is split only if it exceeds ``capacity``, into
    full sequences and a remainder. The columns are ``doc_id``, ``start`` within the document, ``length``,
    ``doc_tokens``, ``sequence_id`` (unique, not consecutive), ``offset`` within the sequence, and ``token_ids`` as
    little-endian 32-bit integers. A group larger than ``task_tokens`` is packed in multiple batches.

    A null or empty text yields only the end token. Every row is packed, including duplicates and rows with a null id,
    and heavily duplicated rows are spread across all groups. Other columns are ignored, and empty input produces an
    empty result. The result is deterministic for given rows and seed, regardless of row order or partitioning.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    get_encoder = share(docs.sparkSession, TextEncoder(tokenizer_file))
    schema = pa.schema(
        [*((name, pa.int64()) for name in _NUMERIC_COLUMNS), ("token_ids", pa.binary())]
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, pieces in groupby(
            _split_documents(batches, get_encoder(), capacity, end_id),
            attrgetter("group"),
        ):
            packed_rows = _pack_group(
                pieces, group * _SEQUENCES_PER_GROUP, capacity, task_tokens
            )
            for rows in batch_by_weight(
                packed_rows,
                lambda row: row["length"] + _ROW_OVERHEAD_TOKENS,
                _TOKENS_PER_BATCH,
            ):
                yield pa.RecordBatch.from_pylist(rows, schema)

    num_groups = count_parts(docs.count(), group_documents)
    collapsed = collapse_hot_keys(
        docs.select(col("doc_id").cast("long"), "text"),
        "doc_id",
        group_documents // _SKEW_FACTOR,
    )
    row_hash = xxhash64(lit(seed), "doc_id", "text", "copy")
    grouped_df = collapsed.unfold(collapsed.rows).withColumn(
        "group", pmod(row_hash, lit(num_groups))
    )
    numeric_ddl = ", ".join(f"{name} long" for name in _NUMERIC_COLUMNS)
    return repartition_by_group(grouped_df, "group", num_groups, row_hash).mapInArrow(
        with_memory_release(pack_partition), f"{numeric_ddl}, token_ids binary"
    )


def assemble_sequences(pieces: DataFrame, capacity: int, pad_id: int = 0) -> DataFrame:
    """Concatenate the pieces from ``pack_documents`` into one row per sequence.

    The columns are ``sequence_id``, ``n_tokens`` (before padding) and ``token_ids``. A sequence is padded to
    ``capacity``, unless its length is a power of two.
    """
    ordered_token_ids = array_sort(collect_list(struct("offset", "token_ids")))[
        "token_ids"
    ]
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        aggregate(ordered_token_ids, lit(b""), lambda acc, x: concat(acc, x)).alias(
            "token_ids"
        ),
    )
    padded = rpad(
        "token_ids",
        capacity * TOKEN_ID_DTYPE.itemsize,
        lit(pad_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little")),
    )
    return sequences_df.withColumn(
        "token_ids",
        when(bit_count("n_tokens") == 1, col("token_ids")).otherwise(padded),
    )
