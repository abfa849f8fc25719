import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from tests.builders import table
from tests.comparison import assert_rows
from tests.llm.corpus import with_extra_columns
from zonemeter.llm.divergence import Smoothing, audit_sources
from zonemeter.llm.postings import IndexBudget, term_frequencies

# Forces many sorted runs, page boundaries inside a term's postings list, and multiple merge passes.
SMALL_BUDGET = IndexBudget(block_bytes=2000, page_postings=7, fan_in=3, fan_out=2)


def build_source_docs_df(spark, rows):
    docs_df = table(spark, "lang string, source string, text string", rows)
    return with_extra_columns(docs_df, "term", "count", "item", "rank", "tile", "total")


def corpus():
    rng = random.Random(3)

    def generate_source_text(source):
        letters = "abcdeÉé"[: 3 + source % 5]
        words = (
            "".join(rng.choices(letters, k=rng.randint(1, 3)))
            for _ in range(rng.randrange(30))
        )
        return "".join(
            rng.choice([word, word.upper()]) + rng.choice(" _7\n[{@") for word in words
        )

    sources = [rng.choice([0, rng.randrange(9)]) for _ in range(900)]
    rows = [
        (
            rng.choice(["en", "en", "de", None]),
            f"s{source}",
            generate_source_text(source),
        )
        for source in sources
    ]
    edge_cases = [
        ("en", None, "a b"),
        ("en", "", "😀 a\xa0b"),
        ("en", "mute", None),
        ("en", "still", "12 !"),
        ("", "s0", "a"),
    ]
    rare_lang_rows = [
        ("xx", "one", "seldom"),
        ("xx", "two", "seen"),
        ("yy", "alone", "a"),
        (None, None, None),
    ]
    return rows + edge_cases + rare_lang_rows + [("en", "copies", "😀 zz yy")] * 12


def extract_terms(text):
    return [
        term.decode()
        for term in re.findall(rb"[a-z\x80-\xff]+", (text or "").encode().lower())
    ]


def reference_term_counts(rows):
    term_freqs = defaultdict(Counter)
    doc_freqs = defaultdict(Counter)
    for lang, source, text in rows:
        for group in (lang or "", source or ""), lang or "":
            term_freqs[group].update(extract_terms(text))
            doc_freqs[group].update(set(extract_terms(text)))
    return term_freqs, doc_freqs


def reference_source_audit(rows, min_documents, top_terms):
    term_freqs, doc_freqs = reference_term_counts(rows)
    groups = [group for group in term_freqs if isinstance(group, tuple)]

    def compute_distribution(group, lang):
        vocab = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= min_documents
        ]
        total = sum(term_freqs[group][term] for term in vocab)
        return {
            term: 1 + 10**9 * (term_freqs[group][term] + 5) // (total + 5 * len(vocab))
            for term in vocab
        }

    for lang, source in groups:
        source_dist, lang_dist = compute_distribution(
            (lang, source), lang
        ), compute_distribution(lang, lang)
        other_dists = {
            group[1]: compute_distribution(group, lang)
            for group in groups
            if group[0] == lang and group[1] != source
        }
        distances = {
            other: sum(abs(source_dist[term] - dist[term]) for term in source_dist)
            for other, dist in other_dists.items()
        }
        term_deltas = {
            term: p - lang_dist[term]
            for term, p in source_dist.items()
            if term_freqs[lang, source][term] and p > lang_dist[term]
        }
        for part, scores, limit in ("pair", distances, None), (
            "term",
            term_deltas,
            top_terms,
        ):
            for rank, item in enumerate(
                sorted(scores, key=lambda item: (-scores[item], item.encode()))[:limit],
                1,
            ):
                yield lang, source, part, item, scores[item], rank


@pytest.mark.parametrize("budget", [IndexBudget(), SMALL_BUDGET])
def test_term_frequencies_match_reference_counts(spark, budget):
    rows = corpus()
    term_freqs, doc_freqs = reference_term_counts(rows)
    expected = [
        (*group, term, count, doc_freqs[group][term], term_freqs[group[0]][term])
        for group in list(term_freqs)
        if isinstance(group, tuple)
        for term, count in term_freqs[group].items()
        if doc_freqs[group[0]][term] >= 2
    ]
    assert_rows(
        term_frequencies(build_source_docs_df(spark, rows).repartition(11), 2, budget),
        expected,
    )


@pytest.mark.parametrize(
    "layout", [{}, {"tile_sources": 3, "tile_postings": 200, "budget": SMALL_BUDGET}]
)
def test_audit_matches_brute_force_pairwise_comparison(spark, layout):
    rows = corpus()
    result_df = audit_sources(
        build_source_docs_df(spark, rows), min_documents=12, top_terms=6, **layout
    )
    assert_rows(result_df, reference_source_audit(rows, 12, 6))


def test_audit_matches_hand_computed_example(spark):
    rows = [("en", "x", "a A a b"), ("en", "y", "b once")]
    result_df = audit_sources(
        build_source_docs_df(spark, [*rows, ("en", "y", "a")]),
        2,
        smoothing=Smoothing(added=1, scale=120),
    )
    # The smoothed shares of a and b are 81 and 41 in source x, 61 and 61 in source y, and 76 and 46 language-wide.
    pair_rows = [("en", "x", "pair", "y", 40, 1), ("en", "y", "pair", "x", 40, 1)]
    assert_rows(
        result_df,
        [*pair_rows, ("en", "x", "term", "a", 5, 1), ("en", "y", "term", "b", 15, 1)],
    )


def test_very_large_text_counts_as_one_document(spark):
    rows = [
        ("en", "x", "first " + "again and Again, " * 1_500_000 + "last"),
        ("en", "x", "again"),
    ]
    counts = {
        "first": (1, 1),
        "again": (3_000_001, 2),
        "and": (1_500_000, 1),
        "last": (1, 1),
    }
    expected = [
        ("en", "x", term, count, doc_freq, count)
        for term, (count, doc_freq) in counts.items()
    ]
    assert_rows(term_frequencies(build_source_docs_df(spark, rows)), expected)


def test_smoothed_share_is_exact_for_very_large_counts(spark):
    count = 3_333_333_333_333_328
    total = 9_999_999_999_999_950
    num_terms = 10
    counts_df = table(
        spark, "count long, total long, terms long", [(count, total, num_terms)]
    )
    assert_rows(
        counts_df.select(Smoothing(scale=3 * 10**9).share(col("count"), "total")),
        [(10**9,)],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(audit_sources(build_source_docs_df(spark, [])), [])
