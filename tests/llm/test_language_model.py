import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.comparison import assert_rows
from tests.llm.corpus import (
    split_ascii_words,
    documents,
    make_edge_case_documents,
    generate_text,
)
from zonemeter.llm.elias_fano import EliasFano, encode
from zonemeter.llm.language_model import LanguageModel, train_language_model
from zonemeter.llm.ngram_trie import dequantise, distinct_ngrams, quantise

END_TOKEN = None


@settings(deadline=None)
@given(st.lists(st.integers(0, 50) | st.integers(0, 1 << 45), min_size=1, max_size=60))
def test_elias_fano_access_and_successor_match_sorted_array(numbers):
    values = np.sort(numbers)
    sequence = EliasFano(encode(values))
    assert sequence[np.arange(len(sequence))].tolist() == values.tolist()
    targets = np.concatenate([values, values + 1, values // 2, [1 << 50]])
    for start, end in [(0, len(values)), (len(values) // 3, len(values) // 2)]:
        actual = sequence.successor(
            targets, np.full(len(targets), start), np.full(len(targets), end)
        )
        assert (
            actual.tolist()
            == (start + np.searchsorted(values[start:end], targets)).tolist()
        )


def test_elias_fano_encoding_is_compact():
    values = np.sort(np.random.default_rng(0).integers(1 << 24, size=1 << 14))
    assert 8 * len(encode(values)) / len(values) < 2.1 + 24 - 14


def test_quantisation_error_is_bounded():
    probabilities = 10 ** -np.linspace(0, 8, 1000)
    assert (
        np.abs(np.log10(dequantise(quantise(probabilities), 0) / probabilities)).max()
        < 0.045
    )


def test_distinct_ngrams_handles_large_token_ids():
    ngrams = (
        np.random.default_rng(0)
        .choice([0, 7, (1 << 32) - 1], (4, 500))
        .astype(np.uint32)
    )
    distinct, inverse_indices = distinct_ngrams(ngrams)
    assert (distinct == np.unique(ngrams, axis=1)).all()
    assert (distinct[:, inverse_indices] == ngrams).all()


class ReferenceModel:
    """Dictionary-based n-gram model with interpolated absolute discounting and quantised weights."""

    def __init__(self, texts, order, discount=0.9):
        self.order, self.discount = order, discount
        self.counts = Counter(
            ngram for text in texts for ngrams in self.events(text) for ngram in ngrams
        )
        self.totals, self.kinds = Counter(), Counter(
            context for context, _ in self.counts
        )
        for (context, _), count in self.counts.items():
            self.totals[context] += count
        weights = {self.backoff(context) for context in self.totals} | set(
            map(self.discounted, self.counts)
        )
        self.stored = dict(
            zip(weights, dequantise(quantise(np.array(list(weights))), 0), strict=True)
        )

    def events(self, text):
        tokens = [END_TOKEN, *split_ascii_words(text), END_TOKEN]
        for pos in range(1, len(tokens)):
            yield [
                (tuple(tokens[pos - size : pos]), tokens[pos])
                for size in range(min(self.order, pos + 1))
            ]

    def backoff(self, context):
        return self.discount * self.kinds[context] / self.totals[context]

    def discounted(self, ngram):
        return (self.counts[ngram] - self.discount) / self.totals[ngram[0]]

    def score(self, text):
        n_tokens = n_known = base_score = score = 0
        for unigram, *higher_order in self.events(text):
            probability = (self.counts[unigram] + 1) / (
                self.totals[()] + self.kinds[()] + 1
            )
            n_tokens = n_tokens + 1
            n_known = n_known + (unigram in self.counts)
            base_score = base_score + math.log10(probability)
            for ngram in (ngram for ngram in higher_order if ngram[0] in self.totals):
                discounted_probability = (
                    self.stored[self.discounted(ngram)] if ngram in self.counts else 0
                )
                probability = (
                    discounted_probability
                    + self.stored[self.backoff(ngram[0])] * probability
                )
            score += math.log10(probability)
        return n_tokens, n_known, base_score, score


@pytest.mark.parametrize(
    ("order", "layout"),
    [
        (3, {"shard_tokens": 4000}),
        (4, {"shard_tokens": 30_000}),
        (3, {"shard_tokens": 2000, "block_bytes": 20_000, "fan_out": 4}),
    ],
)
def test_scores_match_reference_model_for_any_shard_layout(
    spark, tmp_path, order, layout
):
    rng = random.Random(3)
    texts = [
        f"{generate_text(rng, rng.randrange(30), 12)} OF the {generate_text(rng, 3)} of the of"
        for _ in range(1500)
    ]
    rows = [
        *enumerate(texts),
        (2001, "la " * 20_000),
        (2005, "la la la lu"),
        *make_edge_case_documents(3001),
    ]
    reference = ReferenceModel(
        [text for doc_id, text in rows if doc_id and doc_id % 5], order
    )
    docs_df = documents(spark, rows, "learn", "block", "score")
    model_dir = str(tmp_path / "model")
    model = train_language_model(
        docs_df, col("doc_id") % 5 > 0, model_dir, order, **layout
    )
    assert model.summary.tokens == reference.totals[()]
    assert (
        spark.read.parquet(f"{model_dir}/crowded").filter("probability < 1").count() > 0
    )
    expected = [
        (doc_id, bool(doc_id and doc_id % 5), *reference.score(text))
        for doc_id, text in rows
    ]
    assert_rows(model.score_corpus(), expected)

    unseen_rows = [(1, "never seen"), (2, f"w1 w2 new of the {texts[1]}"), (3, None)]
    scores_df = LanguageModel(spark, model_dir).score(documents(spark, unseen_rows))
    assert_rows(
        scores_df, [(doc_id, *reference.score(text)) for doc_id, text in unseen_rows]
    )


def test_trains_and_scores_large_document_without_truncation(spark):
    passage = generate_text(random.Random(5), 100).replace("w", "quitealongword") + " "
    repeats = 12_000
    text = passage * repeats
    assert len(text) > 20 << 20
    reference = ReferenceModel([text], 3)
    # From the second repeat on, each one adds a constant to every metric, so extrapolate linearly.
    metrics_2x = reference.score(passage * 2)
    metrics_3x = reference.score(passage * 3)
    expected = [
        at_2x + (repeats - 2) * (at_3x - at_2x)
        for at_2x, at_3x in zip(metrics_2x, metrics_3x, strict=True)
    ]
    (actual,) = (
        train_language_model(documents(spark, [(1, text)])).score_corpus().collect()
    )
    assert list(actual) == pytest.approx([1, True, *expected], rel=1e-7)


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    model = train_language_model(documents(spark, []))
    assert_rows(model.score_corpus(), [])
    assert_rows(model.score(documents(spark, [(1, "a b")])), [(1, 3, 0, 0.0, 0.0)])
