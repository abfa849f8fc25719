import random
import re
from itertools import groupby

import numpy as np
import pytest

from tests.builders import table
from tests.comparison import assert_rows
from tests.llm.corpus import documents, make_edge_case_documents, generate_text, words
from zonemeter.llm.decontamination import drop_contaminated, find_contamination
from zonemeter.llm.wu_manber import WuManber

BENCHMARK_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("length", [1, 2, 3, 5, 13])
def test_wu_manber_finds_all_occurrences(length):
    text = np.random.default_rng(length).integers(3, size=3000)
    windows = np.lib.stride_tricks.sliding_window_view(text, length)
    patterns = np.unique(windows[[0, -1, *range(100, 3000 - length, 127)]], axis=0)
    expected = np.argwhere((windows[:, None] == patterns).all(axis=2))
    assert sorted(zip(*WuManber(patterns).search(text), strict=True)) == list(
        map(tuple, expected)
    )


def test_shift_table_prunes_most_positions():
    rng = np.random.default_rng(0)
    searcher = WuManber(rng.integers(1000, size=(500, 13)))
    assert len(searcher.possible_ends(rng.integers(1000, size=100_000))) < 500


def reference_contamination(docs, items):
    def tokenize(text):
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    ngram_index = {}
    for item_id, item_tokens in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(item_tokens) - 12, 1) if item_tokens else 0):
            ngram_index.setdefault(item_tokens[start : start + 13], set()).add(item_id)
    for doc_id, tokens in ((doc_id, tokenize(text)) for doc_id, text in docs):
        hits, matched_ids = set(), set()
        for size in set(map(len, ngram_index)):
            for start in range(len(tokens) - size + 1):
                if item_ids := ngram_index.get(tokens[start : start + size]):
                    hits.update(range(start, start + size))
                    matched_ids |= item_ids - {None}
        runs = [
            list(run)
            for is_hit, run in groupby(range(len(tokens)), hits.__contains__)
            if is_hit
        ]
        spans = [(run[0], run[-1] + 1) for run in runs]
        yield doc_id, len(tokens), spans, sorted(map(str, matched_ids)), len(
            hits
        ), bool(hits) and 20 * len(hits) >= len(tokens)


@pytest.fixture(scope="module")
def planted():
    rng = random.Random(2)
    long_items = [words(rng, 30) for _ in range(8)]
    first, second = long_items[:2]
    items = [(item_id, " ".join(item)) for item_id, item in enumerate(long_items, 5)]
    items += [(100, " ".join(first[10:25])), (20, "One"), (20, "short, É item")]
    items += [(None, "no id"), (21, None), (22, "?!")]
    texts = [
        "--".join(first).upper(),
        " ".join(first[:12]),
        " ".join(first[12:]),
        " ".join([*second[:13], *first[3:20], "gap", *second[5:]]),
        " ".join(word for item in long_items for word in item),
        f"{generate_text(rng, 247)} {' '.join(first[:13])}",
        f"{generate_text(rng, 248)} {' '.join(first[:13])}",
        "a SHORT_É ITEM and a short é item",
    ]
    return [*enumerate(texts), *make_edge_case_documents(50)], items * 2


@pytest.mark.parametrize("index_bytes", [1 << 20, 1200])
def test_contamination_matches_brute_force_regardless_of_index_sharding(
    spark, planted, index_bytes
):
    docs, items = planted
    benchmark_df = table(spark, BENCHMARK_SCHEMA, items)
    result_df = find_contamination(
        documents(spark, docs, "matches"), benchmark_df, index_bytes=index_bytes
    )
    assert_rows(result_df, reference_contamination(docs, items))


def test_drop_contaminated_preserves_clean_rows_and_all_columns(spark, planted):
    docs, items = planted
    result_df = drop_contaminated(
        documents(spark, docs, "row", "matches"), table(spark, BENCHMARK_SCHEMA, items)
    )
    clean_docs = [
        doc
        for doc, report in zip(docs, reference_contamination(docs, items), strict=True)
        if not report[-1]
    ]
    assert docs[6] in clean_docs and docs[5] not in clean_docs
    assert_rows(result_df, [(*doc, "row", "matches", "a.b c") for doc in clean_docs])


def test_handles_empty_benchmark_or_corpus(spark):
    empty_benchmark_df = table(spark, BENCHMARK_SCHEMA, [])
    assert_rows(
        find_contamination(documents(spark, [(1, "a b")]), empty_benchmark_df),
        [(1, 2, [], [], 0, False)],
    )
    assert_rows(
        find_contamination(
            documents(spark, []), table(spark, BENCHMARK_SCHEMA, [(1, "a")])
        ),
        [],
    )
