"""Encode a corpus as compressed blocks of word ids, using a sharded vocabulary that is never broadcast.

Words are split on ASCII whitespace, lowercased (A-Z only) and identified by a 64-bit hash. Each document is
preceded by a boundary token, which also marks the end of the previous document. Each block dictionary-encodes
its own words and routes the distinct ones to the vocabulary shards through a ``MessageRouter``.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from zonemeter.llm.ngram_trie import distinct_ngrams
from zonemeter.llm.post import (
    MESSAGE_SCHEMA,
    Parcel,
    MessageRouter,
    compress_array,
    decompress_array,
)
from zonemeter.llm.tasks import count_parts
from zonemeter.llm.words import WHITE_SPACE, chunk_slices, split_words

# Reserved ids. Word ids follow in descending frequency within each shard, which keeps common ids small.
BOUNDARY, UNKNOWN = 0, 1

WORD_ID_DTYPE = np.dtype("<u4")


def _decompress_column(table: pa.Table, name: str, dtype: np.dtype) -> np.ndarray:
    return np.concatenate(
        [
            np.empty(0, dtype),
            *(decompress_array(data, dtype) for data in table[name].to_pylist()),
        ]
    )


def _as_single_list(values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def split_into_blocks(
    docs: DataFrame, is_training: Column, block_bytes: int
) -> DataFrame:
    """Group whole documents into blocks, each with its distinct ``words`` and their counts in ``is_training`` rows.

    Block ids are nondeterministic, so the result must be materialized before it is reused.
    """

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in chunk_slices(batch["text"], block_bytes)
        ):
            words = split_words(chunk["text"], WHITE_SPACE)
            train_mask = np.repeat(
                chunk["learn"].to_numpy(zero_copy_only=False), words.counts
            )
            yield pa.record_batch(
                {
                    "doc_ids": _as_single_list(chunk["doc_id"]),
                    "learn": _as_single_list(chunk["learn"]),
                    "codes": [
                        compress_array(
                            np.insert(words.codes + 1, words.bounds[:-1], BOUNDARY),
                            WORD_ID_DTYPE,
                        )
                    ],
                    "n_words": [len(words.distinct)],
                    "words": [compress_array(words.hashes(), np.uint64)],
                    "uses": [
                        compress_array(
                            np.bincount(
                                words.codes[train_mask], minlength=len(words.distinct)
                            ),
                            WORD_ID_DTYPE,
                        )
                    ],
                }
            )

    input_df = docs.select(
        col("doc_id").cast("long"),
        "text",
        coalesce(is_training, lit(False)).alias("learn"),
    )
    schema = "doc_ids array<long>, learn array<boolean>, codes binary, n_words long, words binary, uses binary"
    return input_df.mapInArrow(build_blocks, schema).withColumn(
        "block", monotonically_increasing_id()
    )


def _assign_word_shards(word_hashes: np.ndarray, n_shards: int) -> np.ndarray:
    return (word_hashes % np.uint64(n_shards)).astype(np.min_scalar_type(n_shards))


def _route_words_to_shards(
    blocks: DataFrame, router: MessageRouter, to_count: bool
) -> DataFrame:
    """Route word hashes to their shards: training words with counts if ``to_count``, else all words without counts."""

    def build_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (block,) in (
            batch.slice(index, 1).to_pylist()
            for batch in batches
            for index in range(len(batch))
        ):
            words = decompress_array(block["words"], np.uint64)
            counts = decompress_array(block["uses"], WORD_ID_DTYPE)
            records = (
                np.stack([words, counts])[:, counts > 0] if to_count else words[None]
            )
            yield router.messages(
                Parcel.of(
                    block["block"],
                    _assign_word_shards(records[0], router.addresses),
                    records,
                )
            )

    return router.delivered(
        blocks.select("block", "words", "uses").mapInArrow(
            build_messages, MESSAGE_SCHEMA
        )
    )


def count_words(blocks: DataFrame, n_shards: int, fan_out: int) -> DataFrame:
    """Build the vocabulary: each ``shard``'s ``words`` and ``counts`` (most frequent first), size and total count."""
    router = MessageRouter(n_shards, 2, np.uint64, fan_out)

    def merge_counts(messages: pa.Table) -> pa.Table:
        block_words, block_counts = router.opened(messages.to_pylist()).records
        words, inverse = np.unique(block_words, return_inverse=True)
        counts = np.bincount(inverse, block_counts).astype(np.int64)
        if (len(words) + UNKNOWN) * n_shards >= np.iinfo(WORD_ID_DTYPE).max:
            raise ValueError("there are too many distinct words for 32-bit ids")
        order = np.argsort(-counts, kind="stable")
        compressed = {
            "words": [compress_array(words[order], np.uint64)],
            "counts": [compress_array(counts[order], np.int64)],
        }
        return pa.table(
            {
                "shard": messages["to"][:1],
                **compressed,
                "n_words": [len(words)],
                "uses": [counts.sum()],
            }
        )

    schema = "shard long, words binary, counts binary, n_words long, uses long"
    return (
        _route_words_to_shards(blocks, router, to_count=True)
        .groupBy("to")
        .applyInArrow(merge_counts, schema)
    )


def with_word_ids(
    blocks: DataFrame,
    vocabulary: DataFrame,
    n_shards: int,
    words_per_task: int,
    fan_out: int,
) -> DataFrame:
    """Replace each block's words with their ``word_ids`` and ``counts`` from the vocabulary.

    Shards are replicated across several tasks when the average lookups per shard exceed ``words_per_task``.
    """
    n_blocks, n_words = blocks.agg(count("*"), F.sum("n_words")).first()
    shard_router = MessageRouter(n_shards, 1, np.uint64, fan_out)
    block_router = MessageRouter(n_blocks, 2, np.int64, fan_out)

    def lookup_word_ids(shard: pa.Table, messages: pa.Table) -> pa.Table:
        words = _decompress_column(shard, "words", np.uint64)
        counts = _decompress_column(shard, "counts", np.int64)
        requests = shard_router.opened(messages.to_pylist())
        (requested_words,), hash_order = requests.records, np.argsort(words)
        responses = np.tile([[UNKNOWN], [0]], len(requested_words))
        if len(words):
            ranks = hash_order[np.searchsorted(words[hash_order][:-1], requested_words)]
            ids_and_counts = (
                UNKNOWN + 1 + ranks * n_shards + shard["to"][0].as_py(),
                counts[ranks],
            )
            responses = np.where(
                words[ranks] == requested_words, ids_and_counts, responses
            )
        return pa.table(block_router.messages(requests.answered(responses)))

    def attach_word_ids(block: pa.Table, responses: pa.Table) -> pa.Table:
        word_shards = _assign_word_shards(
            _decompress_column(block, "words", np.uint64), n_shards
        )
        ids, counts = block_router.opened(responses.to_pylist()).in_order_of(
            word_shards
        )
        block = block.drop_columns("words").append_column(
            "word_ids", [[compress_array(ids, WORD_ID_DTYPE)]]
        )
        return block.append_column("counts", [[compress_array(counts, np.int64)]])

    n_replicas = count_parts(n_words or 0, n_shards * words_per_task)
    replica_id = explode(sequence(lit(0).cast("long"), lit(n_replicas - 1)))
    replicas = vocabulary.withColumnRenamed("shard", "to").withColumn(
        "reader", replica_id
    )
    requests = _route_words_to_shards(blocks, shard_router, to_count=False)
    requests = requests.withColumn("reader", pmod(xxhash64("runs"), lit(n_replicas)))
    cogrouped = replicas.groupBy("to", "reader").cogroup(
        requests.groupBy("to", "reader")
    )
    responses = block_router.delivered(
        cogrouped.applyInArrow(lookup_word_ids, MESSAGE_SCHEMA)
    )
    schema = (
        f"{blocks.drop('words', 'uses').schema.toDDL()}, word_ids binary, counts binary"
    )
    return (
        blocks.drop("uses")
        .groupBy("block")
        .cogroup(responses.groupBy("to"))
        .applyInArrow(attach_word_ids, schema)
    )


@dataclass(frozen=True)
class Block:
    """A decoded ``with_word_ids`` row. Token ``i`` has id ``word_ids[codes[i]]`` and count ``counts[codes[i]]``."""

    number: int
    doc_ids: pa.Array
    learn: np.ndarray
    codes: np.ndarray
    word_ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def read(
        cls, rows: pa.RecordBatch | pa.Table, boundary_count: int
    ) -> Iterator["Block"]:
        """Decode each row into a block. ``boundary_count`` is the training count of the boundary token."""
        for index in range(len(rows)):
            row = {name: rows[name][index] for name in rows.schema.names}
            codes = decompress_array(row["codes"].as_py(), WORD_ID_DTYPE)
            ids = decompress_array(row["word_ids"].as_py(), WORD_ID_DTYPE)
            counts = decompress_array(row["counts"].as_py(), np.int64)
            is_training = row["learn"].values.to_numpy(zero_copy_only=False)
            ids = np.insert(ids, 0, BOUNDARY)
            counts = np.insert(counts, 0, boundary_count)
            yield cls(
                row["block"].as_py(),
                row["doc_ids"].values,
                is_training,
                codes,
                ids,
                counts,
            )

    @property
    def bounds(self) -> np.ndarray:
        """The start offset of each document, followed by the end offset of the last one."""
        return np.append(np.flatnonzero(self.codes == BOUNDARY), len(self.codes))

    @property
    def is_learnt(self) -> np.ndarray:
        return np.repeat(self.learn, np.diff(self.bounds))

    def windows(self, order: int) -> np.ndarray:
        """Return the n-gram codes starting at each token, padded with boundary tokens past the document's end."""
        windows = np.stack([np.roll(self.codes, -offset) for offset in range(order)])
        for offset in range(2, order):
            windows[offset] *= windows[offset - 1] != BOUNDARY
        return windows

    def ngrams(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-grams as word ids, and each window's index into them."""
        ids, ranks = np.unique(self.word_ids, return_inverse=True)
        distinct, inverse = distinct_ngrams(ranks.astype(np.int32).take(windows))
        return ids.take(distinct), inverse
