"""Align the output of two tokenizers, A and B, on the same texts and count the linked token id pairs.

Texts are aligned without a shuffle by ``merge_path.find_token_overlaps``. Each document emits its distinct id pairs,
which are counted across the corpus with partial aggregation. To score documents against those counts, a bounded
number of the most frequent pairs are broadcast, and only the links of the remaining, rarer pairs are shuffled.
"""

from array import array
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    inline,
    length,
    make_valid_utf8,
    monotonically_increasing_id,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from zonemeter.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_binary_lists,
    is_run_start,
    offsets_to_parent_indices,
)
from zonemeter.llm.merge_path import PIECE_STEPS, find_token_overlaps
from zonemeter.llm.storage import stored
from zonemeter.llm.tasks import share
from zonemeter.llm.vocabularies import WORD_BOUNDARY, WORD, Vocabulary
from zonemeter.llm.words import WordCache, chunk_slices, split_at_boundaries
from zonemeter.plans.joins import lookup

_PAIR_COLUMNS = ["a_id", "b_id"]
_COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
_LINK_TYPE = pa.struct(dict.fromkeys((*_PAIR_COLUMNS, "times"), pa.int32()))
_ALIGNMENT_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", *_COUNT_COLUMNS), pa.int64())
    | {"groups": pa.string(), "links": pa.list_(_LINK_TYPE)}
)

# The delimiter after an id in serialized groups: within a side, after the A side, after the B side, and at the end.
_WITHIN, _AFTER_A, _AFTER_B, _AT_END = range(4)
_DELIMITERS = ",", "|", ";", ""


class _Tokens(NamedTuple):
    """The concatenated token ids of several texts, with the offsets of each text in ``bounds``."""

    ids: np.ndarray
    bounds: np.ndarray

    def only_of(self, text_mask: np.ndarray) -> "_Tokens":
        counts = np.diff(self.bounds)
        return _Tokens(
            self.ids[np.repeat(text_mask, counts)],
            lengths_to_offsets(counts * text_mask),
        )


def _concat_alignments(parts: pa.Table) -> pa.Table:
    """Merge the alignments of a text's consecutive parts into a single row."""
    pairs = pa.Table.from_struct_array(pc.list_flatten(parts["links"])).group_by(
        _PAIR_COLUMNS, use_threads=False
    )
    pairs = (
        pairs.aggregate([("times", "sum")])
        .rename_columns(_LINK_TYPE.names)
        .to_struct_array()
        .combine_chunks()
    )
    links = pa.ListArray.from_arrays([0, len(pairs)], pairs.sort())
    counts = [[pc.sum(parts[name]).as_py()] for name in _COUNT_COLUMNS]
    return pa.table(
        [*counts, [";".join(parts["groups"].to_pylist())], links],
        _ALIGNMENT_SCHEMA.names[1:],
    )


class _Aligner:
    """Per-task aligner that caches tokenized words, along with each token id's bytes and decimal string."""

    def __init__(self, a: Vocabulary, b: Vocabulary, memo_bytes: int, piece_steps: int):
        self._sizes = a_size, _ = len(a.spellings), len(b.spellings)
        self._spellings = [
            pa.array(vocab.spellings, pa.large_binary()) for vocab in (a, b)
        ]
        self._lengths = [
            pc.binary_length(token_bytes).to_numpy() for token_bytes in self._spellings
        ]
        token_ids, delimiter_ids = np.divmod(
            np.arange(max(self._sizes) * len(_DELIMITERS)), len(_DELIMITERS)
        )
        id_strings = pc.binary_join_element_wise(
            pc.cast(token_ids, pa.string()),
            pa.array(_DELIMITERS).take(delimiter_ids),
            "",
        )
        self._numerals = id_strings.cast(pa.large_binary())
        self._piece_steps = piece_steps
        self._word_by_word = a.word_by_word and b.word_by_word

        def encode_both(word: str) -> bytes:
            return array(
                "i", a.encode(word) + [a_size + token_id for token_id in b.encode(word)]
            ).tobytes()

        self._memo = WordCache(encode_both, memo_bytes)

    def _tokens(self, texts: list[str]) -> list[_Tokens]:
        """Tokenize each text with A and B. A text gets no tokens on either side unless both encodings round-trip."""
        split = WORD.findall if self._word_by_word else lambda text: [text]
        encoded = [b"".join(map(self._memo.__getitem__, split(text))) for text in texts]
        ids = np.frombuffer(b"".join(encoded), np.int32)
        offsets = lengths_to_offsets(
            np.fromiter(map(len, encoded), np.int64) // ids.itemsize
        )
        is_a = ids < self._sizes[0]
        a_size = self._sizes[0]
        a_offsets = lengths_to_offsets(is_a)[offsets]
        sides = _Tokens(ids[is_a], a_offsets), _Tokens(
            ids[~is_a] - a_size, offsets - a_offsets
        )
        input_bytes = pa.array(texts, pa.large_binary())
        is_lossless = [
            pc.equal(
                concat_binary_lists(token_bytes.take(side.ids), side.bounds),
                input_bytes,
            )
            for token_bytes, side in zip(self._spellings, sides, strict=True)
        ]
        return [
            side.only_of(pc.and_(*is_lossless).to_numpy(zero_copy_only=False))
            for side in sides
        ]

    def _written(
        self,
        a: _Tokens,
        b: _Tokens,
        a_group_offsets: np.ndarray,
        b_group_offsets: np.ndarray,
    ) -> pa.Array:
        """Serialize each text's groups as ``a1,a2|b1;a3|b2,b3``, given the group offsets on both sides."""
        token_ids = np.empty(len(a.ids) + len(b.ids), np.int32)
        offsets = a.bounds + b.bounds
        token_ids[
            np.arange(len(a.ids))
            + np.repeat(b_group_offsets[:-1], np.diff(a_group_offsets))
        ] = a.ids
        token_ids[
            np.arange(len(b.ids))
            + np.repeat(a_group_offsets[1:], np.diff(b_group_offsets))
        ] = b.ids
        delimiter_ids = np.full(len(token_ids), _WITHIN, np.int8)
        delimiter_ids[a_group_offsets[1:] + b_group_offsets[:-1] - 1] = _AFTER_A
        delimiter_ids[a_group_offsets[1:] + b_group_offsets[1:] - 1] = _AFTER_B
        delimiter_ids[offsets[offsets > 0] - 1] = _AT_END
        return concat_binary_lists(
            self._numerals.take(token_ids * len(_DELIMITERS) + delimiter_ids), offsets
        ).view(pa.large_string())

    def _pairs(
        self, a_ids: np.ndarray, b_ids: np.ndarray, offsets: np.ndarray
    ) -> pa.Array:
        """Return each text's distinct linked id pairs with their occurrence counts (``times``)."""
        shape = len(offsets) - 1, *self._sizes
        flat_indices, counts = np.unique(
            (offsets_to_parent_indices(offsets) * shape[1] + a_ids) * shape[2] + b_ids,
            return_counts=True,
        )
        text_indices, *pair_ids = np.unravel_index(flat_indices, shape)
        columns = [column.astype(np.int32) for column in (*pair_ids, counts)]
        return to_list_array(
            text_indices,
            pa.StructArray.from_arrays(columns, fields=list(_LINK_TYPE)),
            shape[0],
        )

    def _aligned(self, texts: list[str]) -> pa.Table:
        """Align a batch of texts. Each ends on a token boundary on both sides, so one merge path covers them all."""
        a, b = sides = self._tokens(texts)
        end_offsets = (
            np.cumsum(lengths[side.ids])
            for lengths, side in zip(self._lengths, sides, strict=True)
        )
        links = find_token_overlaps(*end_offsets, self._piece_steps)
        starts = np.flatnonzero(is_run_start(links.group))
        a_group_offsets = np.append(links.a[starts], len(a.ids))
        b_group_offsets = np.append(links.b[starts], len(b.ids))
        link_offsets = np.searchsorted(links.a, a.bounds)
        counts = map(
            np.diff,
            (
                a.bounds,
                b.bounds,
                np.searchsorted(a_group_offsets, a.bounds),
                link_offsets,
            ),
        )
        pairs = self._pairs(a.ids[links.a], b.ids[links.b], link_offsets)
        return pa.table(
            [*counts, self._written(a, b, a_group_offsets, b_group_offsets), pairs],
            _ALIGNMENT_SCHEMA.names[1:],
        )

    def align(self, texts: pa.Array, chunk_bytes: int) -> pa.Table:
        """Align a chunk of texts. A single-text chunk can be arbitrarily long, so it is split up where possible."""
        prefixed_texts = [f" {text}" if text else "" for text in texts.to_pylist()]
        if len(prefixed_texts) > 1 or not self._word_by_word:
            return self._aligned(prefixed_texts)
        parts = pa.concat_tables(
            self._aligned([part])
            for part in split_at_boundaries(
                prefixed_texts[0], WORD_BOUNDARY, chunk_bytes
            )
        )
        if not pc.min(parts["n_a"]).as_py():
            return self._aligned([""])
        return _concat_alignments(parts)


def align_tokens(
    docs: DataFrame,
    a: Vocabulary,
    b: Vocabulary,
    piece_steps: int = PIECE_STEPS,
    chunk_bytes: int = 256 << 10,
    memo_bytes: int = 64 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups`` and ``links`` for each document.

    Both tokenizers encode ``text`` with a leading space. Token boundaries shared by both split the tokens into
    ``groups``, whose ids are serialized as ``a1,a2|b1;a3|b2,b3``. A link is a pair of tokens whose byte ranges
    overlap, and ``links`` lists each distinct ``a_id`` and ``b_id`` pair with its count (``times``).
    ``piece_steps``, ``chunk_bytes`` and ``memo_bytes`` limit per-task memory and do not affect the result.

    A text has no tokens, groups or links if it is null or empty, or if either encoding fails to round-trip.
    Invalid UTF-8 is replaced with U+FFFD, and texts are never truncated. Every input row is returned, including
    duplicates and rows with a null id. Other columns are ignored, and empty input gives empty output.
    """
    get_vocabularies = share(docs.sparkSession, (a, b))

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _Aligner(*get_vocabularies(), memo_bytes, piece_steps)
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in chunk_slices(batch["text"], chunk_bytes)
        ):
            aligned = aligner.align(chunk["text"], chunk_bytes).add_column(
                0, "doc_id", chunk["doc_id"]
            )
            yield from aligned.cast(_ALIGNMENT_SCHEMA).to_batches()

    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(align_partition, from_arrow_schema(_ALIGNMENT_SCHEMA))


def count_pairs(aligned: DataFrame) -> DataFrame:
    """Count the ``documents`` (rows) that link each ``a_id`` and ``b_id`` pair.

    ``is_best`` flags the pairs with the highest document frequency for their ``a_id``, including ties.
    """
    counts = (
        aligned.select(inline("links"))
        .groupBy(_PAIR_COLUMNS)
        .agg(F.count("*").alias("documents"))
    )
    # Each window partition is bounded by the size of B's vocabulary.
    return counts.withColumn(
        "is_best",
        col("documents") == F.max("documents").over(Window.partitionBy("a_id")),
    )


def _find_frequency_cutoff(pairs: DataFrame, max_pairs: int) -> int:
    """Return a power-of-two document frequency reached by at most ``max_pairs`` pairs, or 1 if all pairs fit."""
    histogram = pairs.groupBy(length(F.bin("documents")).alias("bits")).count()
    histogram = sorted(histogram.collect(), reverse=True)
    running_totals = accumulate(count for _, count in histogram)
    return next(
        (
            1 << bits
            for (bits, _), total in zip(histogram, running_totals, strict=True)
            if total > max_pairs
        ),
        1,
    )


def score_links(aligned: DataFrame, max_broadcast_pairs: int = 1_000_000) -> DataFrame:
    """Replace each document's ``links`` with corpus-level frequency metrics, preserving the other columns.

    ``n_best`` counts the links whose pair is flagged ``is_best`` by ``count_pairs``, and ``count_sum`` sums the
    document frequency of each link's pair. Both are 0 for documents without links. At most
    ``max_broadcast_pairs`` pair counts are broadcast.
    """
    passthrough_cols = struct(
        *(f"`{name}`" for name in aligned.drop("links").columns)
    ).alias("others")
    docs = stored(
        aligned.select(
            monotonically_increasing_id().alias("row"), "links", passthrough_cols
        )
    )
    pairs = stored(count_pairs(docs))
    doc_freq = col("documents")
    link_count = col("times")
    cutoff = _find_frequency_cutoff(pairs, max_broadcast_pairs)
    links = docs.select("row", inline("links"))
    joined = links.join(
        broadcast(pairs.where(doc_freq >= cutoff)), _PAIR_COLUMNS, "left"
    )
    if cutoff > 1:
        rare_links = joined.where(doc_freq.isNull()).select(links.columns)
        joined = joined.unionByName(
            lookup(
                rare_links, pairs.where(doc_freq < cutoff).hint("merge"), _PAIR_COLUMNS
            )
        )
    agg_exprs = {
        "n_best": F.sum(when(col("is_best"), link_count)),
        "count_sum": F.sum(doc_freq * link_count),
    }
    metrics = joined.groupBy("row").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return (
        docs.join(metrics, "row", "left")
        .fillna(0, list(agg_exprs))
        .select("others.*", *agg_exprs)
    )
