"""Tests for the weakly supervised toxicity classifier. The insults, real or invented, are synthetic test data."""

import math
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh3_64_intdigest

from tests.builders import table
from tests.comparison import assert_rows, collect_sorted_rows
from tests.llm.corpus import documents, make_edge_case_documents, words
from zonemeter.llm.label_model import fit_label_model
from zonemeter.llm.lexicons import mine_terms
from zonemeter.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from zonemeter.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from zonemeter.llm.voters import LexiconVoter

LABELS_SCHEMA = "doc_id long, toxic int"
SLURS = [
    "grobnak",
    "Zürp!",
    "«flerg»",
    *(f"skunz{suffix}" for suffix in "abcdefghijklmnopqrstuvwxyz"),
]


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(40_000) < 0.3
    rates = np.array([[0.05, 0.1, 0.2, 0.02, 0.1, 0.6], [0.8, 0.7, 0.6, 0.5, 0.9, 0.1]])
    votes = rng.random((len(y_true), 6)) < rates[y_true.astype(int)]
    votes = np.column_stack([votes, votes[:, 2], votes[:, 2]]).astype(int)
    polarities = np.array([1, 1, 1, 1, 1, -1, 1, 1])
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(
        vote_patterns, counts, np.zeros((2, len(counts))), polarities
    )
    true_accuracies = [
        (y_true[voted == 1] == (polarity > 0)).mean()
        for voted, polarity in zip(votes.T, polarities, strict=True)
    ]
    assert model.accuracies(polarities) == pytest.approx(true_accuracies, abs=0.05)
    assert model.correlations()[2, [6, 0]] == pytest.approx([1, 0], abs=0.05)
    assert ((model.posterior(votes) > 0.5) == y_true).mean() > 0.95


def test_posteriors_match_bayes_rule_for_all_vote_patterns():
    def joint_probability(label, votes):
        # The third voter is strongly correlated with the second; the others are conditionally independent.
        rates = [
            (0.1, 0.8)[label],
            (0.2, 0.7)[label],
            (0.05, 0.9)[votes[1]],
            (0.3, 0.6)[label],
        ]
        return (0.75, 0.25)[label] * math.prod(
            (1 - rate, rate)[vote] for rate, vote in zip(rates, votes, strict=True)
        )

    vote_patterns = np.array(list(product(range(2), repeat=4)))
    joint = np.array(
        [
            [joint_probability(label, votes) for votes in vote_patterns]
            for label in range(2)
        ]
    )
    model = fit_label_model(
        vote_patterns, 1e8 * joint.sum(axis=0), 1e7 * joint, np.ones(4)
    )
    assert model.posterior(vote_patterns) == pytest.approx(
        joint[1] / joint.sum(axis=0), abs=1e-4
    )


def test_logistic_regression_recovers_weights_from_soft_labels():
    dense = np.random.default_rng(1).normal(size=(300, 4))
    weights = np.array([2.0, -1.0, 0.0, 0.5])
    features = SparseMatrix(*np.nonzero(dense), dense.ravel(), dense.shape)
    fitted_weights = fit_logistic(
        features, sigmoid(dense @ weights), np.ones(300), np.full(4, 1e-6)
    )
    assert fitted_weights == pytest.approx(weights, abs=1e-3)


def corpus(count, slurs):
    rng = random.Random(10)
    for doc_id in range(count):
        tokens = words(rng, rng.randint(5, 80), 400) + rng.choices(
            slurs, k=rng.randint(2, 5) * (doc_id % 7 == 0)
        )
        yield doc_id, " ".join(rng.sample(tokens, len(tokens)))


def test_classifies_held_out_documents_in_unknown_language(spark):
    rare_words = " ".join(f"{i}rare" for i in range(80))
    near_duplicates = [
        (2000 + i, f"{rare_words} grobnak skunza w{i}") for i in range(12)
    ]
    rows = [
        *corpus(1200, SLURS),
        *near_duplicates,
        (2500, "1rare 2rare 3rare 4rare w1"),
        *make_edge_case_documents(3000),
    ]
    labels = [(doc_id, int(doc_id % 7 == 0)) for doc_id in range(800)] + [
        (doc_id, 1) for doc_id, _ in near_duplicates
    ]
    labels += [(1, 1), (2, None), (None, 1), (9999, 1), (7, 1), (3000, 0)]
    docs_df = documents(spark, rows, "lot", "toxic", "ballot")
    model = train_toxicity_model(
        docs_df, table(spark, LABELS_SCHEMA, labels), sample_bytes=600_000
    )
    scored_rows = collect_sorted_rows(
        score_toxicity(docs_df, model).select("doc_id", "text", "toxicity")
    )
    assert len(scored_rows) == len(rows)
    assert {doc_id for doc_id, _, score in scored_rows if score >= 0.5} == {
        *range(0, 1200, 7),
        *range(2000, 2012),
    }
    assert len({score for _, text, score in scored_rows if not text}) == 1
    assert model.voter_report()["mined_terms_2"]["accuracy"] > 0.95
    clean_rows = [
        (doc_id, text, "lot", "toxic", "ballot", "a.b c")
        for doc_id, text, score in scored_rows
        if score < 0.5
    ]
    assert_rows(drop_toxic(docs_df, model), clean_rows)


def test_near_duplicate_texts_do_not_displace_rarer_mined_terms(spark):
    duplicated_text = " ".join(f"{i}rare" for i in range(200))
    rows = [(f"{duplicated_text} w{i}", True) for i in range(20)]
    rows += [
        (f"{slur} w{i}", True) for i in range(8) for slur in ("grobnak", f"zürp{i}")
    ]
    rows += [(f"w{i} w{i + 1}", False) for i in range(300)]
    examples_df = table(spark, "text string, toxic boolean", rows)
    assert mine_terms(examples_df, most_terms=2) == {
        "grobnak": (8 / 9, 0),
        "zürp*": (8 / 9, 0),
    }
    with pytest.raises(ValueError, match="2 terms mark toxic texts"):
        mine_terms(examples_df, most_terms=1)


def test_default_voters_detect_toxicity_without_labels(spark):
    docs_df = documents(
        spark, list(corpus(400, ["Idiots", "moron", "stupid", "damn", "shut up"]))
    )
    model = train_toxicity_model(docs_df, table(spark, LABELS_SCHEMA, []))
    toxic_score, clean_score = model.scores(
        pa.array(["w1 stupid w2 moron", "w1 w2 please"])
    ).to_pylist()
    assert clean_score < 0.1 < 0.5 < toxic_score


def test_scores_match_reference_implementation(spark):
    lexicons = [{"grobnak"}, {"flerg", "skunza"}, {"w1", "w2"}]
    voters = [
        LexiconVoter(f"lexicon_{n}", frozenset(terms))
        for n, terms in enumerate(lexicons)
    ]
    rows = list(corpus(200, ["grobnak", "flerg", "skunza"]))
    model = train_toxicity_model(
        documents(spark, rows), table(spark, LABELS_SCHEMA, []), voters
    )

    def reference_score(text):
        buckets = {xxh3_64_intdigest(word.encode()) % 2**16 for word in text.split()}
        vote_indices = [
            2**16 + 1 + n
            for n, terms in enumerate(lexicons)
            if terms & set(text.split())
        ]
        logit = (
            model.weights[list(buckets)].sum() / math.sqrt(len(buckets))
            + model.weights[[2**16, *vote_indices]].sum()
        )
        return 1 / (1 + math.exp(-logit))

    scored_df = score_toxicity(documents(spark, rows), model).select(
        "doc_id", "toxicity"
    )
    assert_rows(scored_df, [(doc_id, reference_score(text)) for doc_id, text in rows])


def test_model_trained_on_empty_corpus_predicts_non_toxic(spark):
    model = train_toxicity_model(
        documents(spark, []), table(spark, LABELS_SCHEMA, [(1, 1)])
    )
    assert model.scores(pa.array(["", "anything"])).to_numpy().max() < 0.5
    assert_rows(score_toxicity(documents(spark, []), model), [])
