"""Lexicons of words and stems, and language-agnostic mining of them from labelled documents.

A term is either a lower-case word or a stem such as ``insult*``, which matches any longer word with that prefix.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    lit,
    log,
    regexp_count,
    size,
    when,
    xxhash64,
)

from zonemeter.llm.arrays import distinct_pairs
from zonemeter.llm.tasks import with_memory_release
from zonemeter.llm.words import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    chunk_slices,
    split_words,
)
from zonemeter.plans.joins import broadcast_if_small, lookup
from zonemeter.plans.lineage import materialize

STEM_LENGTHS = (7, 6, 5, 4, 3)

# Unicode ranges for Latin-1, general and CJK punctuation.
_UNICODE_PUNCTUATION = r"[\x{00A0}-\x{00BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"

# Within a document, a stem is counted once per distinct matching word, up to this cap.
_MAX_USES = 3

# Minimum credit for a term to be selected. Each occurrence in a clean document raises the threshold by this amount.
_MIN_CREDIT = 0.3

_BROADCAST_BYTES = 16 << 20


class TermStats(NamedTuple):
    """The fraction of a term's occurrences that are in toxic documents, and its frequency per word of clean text."""

    precision: float
    clean_rate: float


def split_alphanumeric_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lower-case runs of letters and digits."""
    return split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " "),
        NOT_ALPHANUMERIC,
    )


def _iter_term_forms(words: TokenizedTexts) -> Iterator[pa.Array]:
    """Yield the distinct words, then their stems from longest to shortest. A stem is null if the word is too short."""
    full_words = words.distinct.cast(pa.string())
    yield full_words
    lengths = pc.utf8_length(full_words)
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(full_words, 0, length), "*", ""
        )
        yield pc.if_else(pc.greater(lengths, length), stems, None)


class Lexicon:
    def __init__(self, terms: Sequence[str]):
        self.terms = pa.array(terms, pa.string())

    def fitting(self, words: TokenizedTexts) -> np.ndarray:
        """Return the index of the matching term for each form of each distinct word, or -1 if there is none."""
        return np.stack(
            [
                pc.index_in(form, self.terms).fill_null(-1).to_numpy()
                for form in _iter_term_forms(words)
            ]
        )

    def closest(self, words: TokenizedTexts) -> np.ndarray:
        """Return the index of the most specific matching term for each distinct word, or -1 if there is none."""
        matches = self.fitting(words)
        return matches[(matches >= 0).argmax(axis=0), np.arange(matches.shape[1])]


def _count_uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each term's ``toxic`` and ``clean`` occurrences and its toxic document frequency (``witnesses``)."""
    for chunk in (
        batch[rows]
        for batch in batches
        for rows in chunk_slices(batch["text"], 6 << 20)
    ):
        words = split_alphanumeric_words(chunk["text"])
        is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)
        docs, codes = distinct_pairs(words.owners, words.codes)
        for form in _iter_term_forms(words):
            terms = form.dictionary_encode()
            term_ids = terms.indices.fill_null(-1).to_numpy()[codes]
            n_terms = len(terms.dictionary)
            pairs, word_counts = np.unique(
                (docs * n_terms + term_ids)[term_ids >= 0], return_counts=True
            )
            pair_docs, pair_terms = np.divmod(pairs, max(n_terms, 1))
            occurrences = np.minimum(word_counts, _MAX_USES)
            in_toxic = is_toxic[pair_docs]
            weights = {
                "witnesses": in_toxic,
                "toxic": occurrences * in_toxic,
                "clean": occurrences * ~in_toxic,
            }
            counts = {
                name: np.bincount(pair_terms, values, n_terms).astype(np.int32)
                for name, values in weights.items()
            }
            yield pa.record_batch({"term": terms.dictionary, **counts})


def _log_likelihood_ratio(toxic_rate: float) -> Column:
    """Return the log-likelihood ratio of a term's observed toxic rate against the overall ``toxic_rate``."""
    total = col("toxic") + col("clean")
    toxic, clean = (
        coalesce(col(label) * log(col(label) / (total * base_rate)), lit(0.0))
        for label, base_rate in (("toxic", toxic_rate), ("clean", 1 - toxic_rate))
    )
    return toxic + clean


def _match_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per ``term`` matching each distinct ``word`` of each ``doc``."""
    for chunk in (
        batch[rows] for batch in batches for rows in chunk_slices(batch["text"])
    ):
        words = split_alphanumeric_words(chunk["text"])
        docs, codes = distinct_pairs(words.owners, words.codes)
        doc_words = {
            "doc": chunk["doc"].take(docs),
            "word": words.hashes().view(np.int64)[codes],
        }
        for form in _iter_term_forms(words):
            yield pa.record_batch(doc_words | {"term": form.take(codes)}).drop_null()


def _assign_term_credits(toxic_examples: DataFrame, candidates: DataFrame) -> DataFrame:
    """Split one unit of credit per toxic document evenly among its words that match a candidate, and sum by term."""
    texts = toxic_examples.select(xxhash64("text").alias("doc"), "text")
    matches = texts.mapInArrow(
        with_memory_release(_match_terms), "doc long, word long, term string"
    )
    candidate_matches = lookup(
        matches,
        broadcast_if_small(candidates.select("term"), _BROADCAST_BYTES),
        ["term"],
        "left_semi",
    )
    docs = candidate_matches.groupBy("doc").agg(
        collect_list("term").alias("terms"), collect_set("word").alias("words")
    )
    shares = docs.select("terms", (1 / size("words")).alias("share")).withColumn(
        "term", explode("terms")
    )
    return shares.groupBy("term").agg(F.round(F.sum("share"), 6).alias("credit"))


def _drop_redundant_stems(candidates: DataFrame) -> DataFrame:
    """Drop stems whose margin (toxic minus clean occurrences) is no higher than that of a longer term they cover."""
    term = col("term")
    margin = col("toxic") - col("clean")
    term_length = F.length(term) - term.endswith("*").cast("int")
    stems = [
        when(term_length > length, concat(term.substr(1, length), lit("*")))
        for length in STEM_LENGTHS
    ]
    child_margins = candidates.select(
        explode(array(*stems)).alias("term"), margin.alias("lead")
    ).dropna()
    best_margins = child_margins.groupBy("term").agg(F.max("lead").alias("best"))
    return (
        candidates.join(best_margins, "term", "left")
        .filter(col("best").isNull() | (margin > col("best")))
        .drop("best")
    )


def mine_terms(examples: DataFrame, most_terms: int) -> dict[str, TermStats]:
    """Return the terms that indicate toxicity in ``examples`` (``text``, ``toxic``), with reliability statistics.

    Candidates are terms that occur mostly in toxic documents and pass a significance test. Rare words from a heavily
    duplicated toxic text also pass, but dozens of them share each document, so each earns little credit. Raises
    ``ValueError`` if more than ``most_terms`` terms qualify. Returns no terms unless both classes are present.
    """
    words_if_clean = when(~col("toxic"), regexp_count("text", lit(" ")) + 1)
    toxic_rate, n_clean_words = examples.agg(
        avg(col("toxic").cast("int")), F.sum(words_if_clean)
    ).first()
    if toxic_rate in (None, 0, 1):
        return {}
    schema = "term string, witnesses int, toxic int, clean int"
    counts = examples.select("text", "toxic").mapInArrow(
        with_memory_release(_count_uses), schema
    )
    totals = counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in counts.columns[1:])
    )
    scored = materialize(
        totals.filter(col("witnesses") > 1).withColumn(
            "surprise", _log_likelihood_ratio(toxic_rate)
        )
    )
    is_candidate = (col("toxic") > col("clean")) & (
        col("surprise") > math.log1p(scored.count())
    )
    candidates = materialize(_drop_redundant_stems(scored.filter(is_candidate)))
    credited = candidates.join(
        _assign_term_credits(examples.filter("toxic"), candidates), "term"
    )
    selected = materialize(
        credited.filter(col("credit") >= _MIN_CREDIT * (col("clean") + 1))
    )
    if (count := selected.count()) > most_terms:
        raise ValueError(
            f"{count} terms mark toxic texts, but a task may hold only {most_terms}; raise most_terms"
        )
    return {
        row.term: TermStats(
            row.toxic / (row.toxic + row.clean + 1), row.clean / n_clean_words
        )
        for row in sorted(selected.collect(), key=lambda row: (-row.surprise, row.term))
    }
