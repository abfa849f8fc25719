import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.comparison import assert_rows
from tests.llm.corpus import (
    split_ascii_words,
    documents,
    make_edge_case_documents,
    words,
)
from zonemeter.llm import shingles
from zonemeter.llm.near_duplicates import (
    Likeness,
    drop_near_duplicates,
    group_near_duplicates,
)
from zonemeter.llm.queries import near_duplicate_groups
from zonemeter.llm.shingles import find_spanning_links, super_min_hash


def test_early_termination_does_not_change_signatures(monkeypatch):
    monkeypatch.setattr(shingles, "_ELEMENTS_AT_ONCE", 64)
    elements = np.arange(300, dtype=np.uint64)
    singleton_signatures = super_min_hash(list(elements[:, None]), 20)
    assert (
        np.sort(singleton_signatures >> np.uint64(40), axis=1) == np.arange(20)
    ).all()
    sizes = 2, 17, 300
    set_signatures = super_min_hash([elements[:size] for size in sizes], 20)
    assert (
        set_signatures == [singleton_signatures[:size].min(axis=0) for size in sizes]
    ).all()


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.arange(600 * 30, dtype=np.uint64).reshape(600, 30)
    estimates = (
        super_min_hash(list(unions[:, :22]), 64)
        == super_min_hash(list(unions[:, 7:]), 64)
    ).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.var() < 0.7 * 0.25 / 64


def test_near_duplicate_cluster_yields_only_spanning_tree_links():
    shingle_sets = [np.append(np.arange(100), 1000 + i) for i in range(200)]
    assert (
        len(list(find_spanning_links(shingle_sets, np.arange(200), Fraction(4, 5))))
        == 199
    )


def reference_near_duplicates(rows, threshold_percent):
    token_lists = [split_ascii_words(text) for _, text in rows]
    shingle_sets = [
        {
            tuple(tokens[start : start + 5])
            for start in range(max(len(tokens) - 4, bool(tokens)))
        }
        for tokens in token_lists
    ]
    groups = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            groups = [groups[i] if group == groups[j] else group for group in groups]
    for (doc_id, _), shingle_set, group in zip(rows, shingle_sets, groups, strict=True):
        member_ids = [
            other_id
            for (other_id, _), other_group in zip(rows, groups, strict=True)
            if other_group == group
        ]
        min_id = min(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        )
        yield doc_id, len(shingle_set), min_id, doc_id == min_id, len(member_ids)


@pytest.fixture(scope="module")
def planted():
    """Return rows with a loose cluster, a transitive chain, texts sharing only a passage, and pairs above and below the threshold."""
    rng = random.Random(8)
    original = words(rng, 150)
    chain = words(rng, 300)
    passage = words(rng, 60)
    pair = words(rng, 104)
    texts = [
        [word if rng.random() > 0.012 else f"edit{i}" for word in original]
        for i in range(120)
    ]
    texts += [chain[start : start + 100] for start in range(0, 200, 6)]
    texts += [passage + words(rng, 12) for _ in range(40)]
    texts += [
        texts[-1][:-1],
        pair,
        pair[:89],
        pair[16:],
        ["a", "b"],
        ["A", "\tb\n"],
        ["ab"],
        ["no", "id", "at", "all"],
    ]
    rng.shuffle(texts)
    return [*enumerate(map(" ".join, texts)), *make_edge_case_documents(1000)]


@pytest.mark.parametrize("block_shingles", [250_000, 3000])
def test_groups_match_brute_force_for_any_block_size(spark, planted, block_shingles):
    docs_df = documents(spark, planted, "identity", "node", "size")
    assert_rows(
        group_near_duplicates(docs_df, Likeness(0.85, block_shingles=block_shingles)),
        reference_near_duplicates(planted, 85),
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = " ".join(words(random.Random(9), 60))
    retained_rows = [
        (1, text),
        (4, "alone"),
        (5, None),
        (5, None),
        (6, ""),
        (None, "no id"),
    ]
    duplicate_rows = [
        (1, text),
        (2, f"{text} more"),
        (None, text.upper()),
        (None, "no id"),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, duplicate_rows + retained_rows, "row", "identity")
    )
    assert_rows(
        deduplicated_df, [(*row, "row", "identity", "a.b c") for row in retained_rows]
    )


def test_empty_input_returns_no_groups(spark):
    assert_rows(group_near_duplicates(documents(spark, [])), [])


def test_standard_query_uses_inclusive_85_percent_threshold(spark, tmp_path):
    # A 104-word text has 100 shingles: its first 89 words contain 85 of them, and its first 88 contain 84.
    doc_specs = {1: ("a", 104), 2: ("a", 89), 3: ("b", 104), 4: ("b", 88)}
    rows = [
        (doc_id, " ".join(f"{prefix}{n}" for n in range(length)))
        for doc_id, (prefix, length) in doc_specs.items()
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (1, 100, 1, True),
        (2, 85, 1, False),
        (3, 100, 3, True),
        (4, 84, 4, True),
    ]
    assert_rows(
        near_duplicate_groups(spark, str(tmp_path)).drop("group_size"), expected
    )
