"""Detect benchmark contamination in a corpus, so that models are not trained on their test data.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. Every n-gram of
``window`` words in an item is a pattern, and a shorter item is a single pattern. The corpus is searched in place
with Wu-Manber tables over word ids, so matches are exact and unaffected by hash collisions.
"""

from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from zonemeter.llm.arrays import to_list_array, is_run_start, concat_ranges
from zonemeter.llm.tasks import apply_text_udf, count_parts, share, struct_array
from zonemeter.llm.words import NOT_ALPHANUMERIC, split_words
from zonemeter.llm.wu_manber import WuManber
from zonemeter.plans.joins import broadcast_if_small, lookup
from zonemeter.plans.lineage import materialize

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5

# The number of bytes of benchmark text per broadcast index.
INDEX_BYTES = 4 << 20

_MATCHES_SCHEMA = "struct<n_words: long, spans: array<struct<start: long, end: long>>, item_ids: array<string>>"


class _NgramIndex:
    """An inverted index from the distinct n-grams of one length to the benchmark items that contain them."""

    def __init__(self, ngrams: np.ndarray, items: np.ndarray):
        patterns, pattern_ids = np.unique(ngrams, axis=0, return_inverse=True)
        pattern_ids, self._items = np.unique(
            np.stack([pattern_ids.ravel(), items])[:, items >= 0], axis=1
        )
        self._bounds = np.searchsorted(pattern_ids, np.arange(len(patterns) + 1))
        self.searcher = WuManber(patterns)

    def sources(
        self, text_indices: np.ndarray, pattern_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand (text, pattern) pairs into (text, item) pairs."""
        text_indices, pattern_ids = np.divmod(
            np.unique(text_indices * len(self._bounds) + pattern_ids), len(self._bounds)
        )
        item_counts = self._bounds[pattern_ids + 1] - self._bounds[pattern_ids]
        return (
            np.repeat(text_indices, item_counts),
            self._items[concat_ranges(self._bounds[pattern_ids], item_counts)],
        )


class _BenchmarkIndex:
    def __init__(self, items: pa.Table, window: int):
        words = split_words(items["text"].combine_chunks(), NOT_ALPHANUMERIC)
        self._symbols = {
            word: word_id for word_id, word in enumerate(words.spellings())
        }
        item_ids = items["item_id"].to_pylist()
        id_to_index = {
            item_id: index
            for index, item_id in enumerate(sorted(set(item_ids) - {None}))
        }
        self._item_ids = pa.array(list(id_to_index), pa.string())
        item_indices = np.array(
            [id_to_index.get(item_id, -1) for item_id in item_ids], np.int64
        )
        lengths = np.minimum(words.counts, window)
        self._windows = []
        for length in np.unique(lengths[lengths > 0]):
            rows = np.flatnonzero(lengths == length)
            ngram_counts = words.counts[rows] - length + 1
            ngrams = np.lib.stride_tricks.sliding_window_view(words.codes, length)[
                concat_ranges(words.bounds[rows], ngram_counts)
            ]
            self._windows.append(
                _NgramIndex(ngrams, np.repeat(item_indices[rows], ngram_counts))
            )

    def search(self, texts: pa.Array) -> pa.StructArray:
        words = split_words(texts, NOT_ALPHANUMERIC)
        word_ids = np.fromiter(
            map(self._symbols.get, words.spellings(), repeat(-1)), np.int32
        )[words.codes]
        text_indices = words.owners
        stride = len(self._item_ids) + 1
        is_hit = np.zeros(len(word_ids), bool)
        encoded_pairs = [text_indices[:0]]
        for ngram_index in self._windows:
            starts, pattern_ids = ngram_index.searcher.search(word_ids)
            in_one_text = (
                text_indices[starts]
                == text_indices[starts + ngram_index.searcher.length - 1]
            )
            starts = starts[in_one_text]
            pattern_ids = pattern_ids[in_one_text]
            for offset in range(ngram_index.searcher.length):
                is_hit[starts + offset] = True
            matched_texts, matched_items = ngram_index.sources(
                text_indices[starts], pattern_ids
            )
            encoded_pairs.append(matched_texts * stride + matched_items)
        matched_texts, matched_items = np.divmod(
            np.unique(np.concatenate(encoded_pairs)), stride
        )

        hits = np.flatnonzero(is_hit)
        span_offsets = np.flatnonzero(
            np.append(
                is_run_start(hits - np.arange(len(hits)) + text_indices[hits]), True
            )
        )
        first_hits = hits[span_offsets[:-1]]
        starts = first_hits - words.bounds[text_indices[first_hits]]
        return struct_array(
            n_words=words.counts,
            spans=to_list_array(
                text_indices[first_hits],
                struct_array(start=starts, end=starts + np.diff(span_offsets)),
                len(texts),
            ),
            item_ids=to_list_array(
                matched_texts, self._item_ids.take(matched_items), len(texts)
            ),
        )


def _find_matches(items: DataFrame, window: int, text: Column) -> Column:
    get_index = share(items.sparkSession, _BenchmarkIndex(items.toArrow(), window))
    return apply_text_udf(
        lambda texts: get_index().search(texts), _MATCHES_SCHEMA, text
    )


def _merge_spans(spans: Column) -> Column:
    """Sort spans and merge those that overlap or are adjacent."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        extended = last.withField("end", greatest(last["end"], span["end"]))
        merged = array_append(F.slice(acc, 1, size(acc) - 1), extended)
        return when(span["start"] <= last["end"], merged).otherwise(
            array_append(acc, span)
        )

    return aggregate(
        array_sort(spans),
        array().cast("array<struct<start: long, end: long>>"),
        merge_span,
    )


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, index_bytes: int
) -> DataFrame:
    """Return each ``row`` with its ``matches``. Hits for all but one benchmark chunk are materialized and joined back."""
    if window < 1:
        raise ValueError("a window must hold at least one word")
    items = benchmark.select(col("item_id").cast("string"), "text").filter(
        col("text") != ""
    )
    total_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 0
    )
    num_chunks = count_parts(total_bytes, index_bytes)
    final_chunk, *other_chunks = (
        items.filter(pmod(xxhash64("item_id", "text"), lit(num_chunks)) == i)
        for i in range(num_chunks)
    )
    rows_df, text = docs.select(struct("*").alias("row")), col("row.text")
    if not other_chunks:
        return rows_df.withColumn("matches", _find_matches(final_chunk, window, text))

    def materialize_hits(chunk: DataFrame) -> DataFrame:
        hits = F.filter(
            array(_find_matches(chunk.distinct(), window, text)),
            lambda match: size(match["spans"]) > 0,
        )
        return materialize(rows_df.select("digest", explode(hits).alias("found")))

    rows_df = rows_df.withColumn("digest", sha2(text, 256))
    hits_df = (
        reduce(DataFrame.union, map(materialize_hits, other_chunks))
        .groupBy("digest")
        .agg(collect_set("found").alias("found"))
    )
    joined_df = lookup(
        rows_df, broadcast_if_small(materialize(hits_df)), ["digest"], "left"
    ).select(
        "row",
        array_append(
            coalesce("found", array()),
            _find_matches(final_chunk.distinct(), window, text),
        ).alias("found"),
    )
    matches = struct(
        col("found")[0]["n_words"].alias("n_words"),
        _merge_spans(flatten("found.spans")).alias("spans"),
        array_sort(array_distinct(flatten("found.item_ids"))).alias("item_ids"),
    )
    return joined_df.select("row", matches.alias("matches"))


def _matched_word_count() -> Column:
    return aggregate(
        "matches.spans",
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def _is_contaminated(percent: int) -> Column:
    return (_matched_word_count() > 0) & (
        100 * _matched_word_count() >= percent * col("matches.n_words")
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    percent: int = CONTAMINATED_PERCENT,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Report the overlap of each row of ``docs`` (``doc_id``, ``text``) with ``benchmark`` (``item_id``, ``text``).

    The output columns are ``doc_id``; ``n_words``; ``spans``, the zero-based, end-exclusive word ranges covered by
    matching n-grams; ``item_ids``, the matched items as sorted strings; ``n_hit``, the number of words in spans;
    and ``contaminated``, which is true if ``n_hit`` is positive and at least ``percent`` percent of ``n_words``.
    A benchmark larger than ``index_bytes`` is split into chunks, each requiring its own scan of the corpus.

    Null and empty texts have no words and match nothing. Texts are never truncated. Duplicate documents and
    documents with null ids each keep their row. Item ids are deduplicated, and an item with a null id
    contributes to spans but is not listed. Other columns are ignored. An empty benchmark matches nothing, and
    empty ``docs`` produce an empty result.
    """
    return _with_matches(
        docs.select("doc_id", "text"), benchmark, window, index_bytes
    ).select(
        "row.doc_id",
        "matches.*",
        _matched_word_count().alias("n_hit"),
        _is_contaminated(percent).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    percent: int = CONTAMINATED_PERCENT,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, preserving all input columns."""
    return (
        _with_matches(docs, benchmark, window, index_bytes)
        .filter(~_is_contaminated(percent))
        .select("row.*")
    )
