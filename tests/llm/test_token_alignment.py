import hashlib
import os
import random
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.builders import table
from tests.comparison import assert_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_extra_columns,
)
from zonemeter.llm import queries
from zonemeter.llm.merge_path import find_diagonal_crossings, find_token_overlaps
from zonemeter.llm.token_alignment import align_tokens, count_pairs, score_links
from zonemeter.llm.vocabularies import WORD, ByteLevelVocabulary, PieceVocabulary

EDGE_CASE_FRAGMENTS = [
    *"aZsé ß×ſ7'.,!-\xa0\x1c\x85\x00\n\r\t ́😀語",
    " ",
    "  ",
    " the",
    "'ll",
    "<|endoftext|>",
    "<s>",
    "<0x41>",
]
BOUNDARIES_STRATEGY = st.sets(st.integers(1, 39)).map(
    lambda offsets: np.array([*sorted(offsets), 40])
)


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def vocabularies():
    return ByteLevelVocabulary(
        get_tokenizer_path(queries.BYTE_LEVEL_FILE)
    ), PieceVocabulary(get_tokenizer_path(queries.PIECE_MODEL_FILE))


@cache
def plain_tokenizers():
    byte_level = Tokenizer.from_file(get_tokenizer_path(queries.BYTE_LEVEL_FILE))
    byte_level.encode_special_tokens = True
    return byte_level, SentencePieceProcessor(
        model_file=get_tokenizer_path(queries.PIECE_MODEL_FILE)
    )


def reference_tokens(text):
    """Encode the full text with both tokenizer libraries and return a list of (token ID, byte length) for each."""
    byte_level, sentence_piece = plain_tokenizers()
    if not text or "▁" in text:
        return [], []
    encoded = byte_level.encode(f" {text}", add_special_tokens=False)
    b_tokens = [
        (
            token_id,
            (
                1
                if sentence_piece.is_byte(token_id)
                else len(
                    sentence_piece.id_to_piece(token_id).replace("▁", " ").encode()
                )
            ),
        )
        for token_id in sentence_piece.encode(text)
    ]
    return list(zip(encoded.ids, map(len, encoded.tokens), strict=True)), b_tokens


def reference_alignment(text):
    """Compute the expected counts, groups and links by mapping each byte to its token in both tokenizations."""
    tokenizations = a_tokens, b_tokens = reference_tokens(text)
    byte_to_token_maps = [
        [index for index, (_, length) in enumerate(tokens) for _ in range(length)]
        for tokens in tokenizations
    ]
    links = Counter(
        (a_tokens[i][0], b_tokens[j][0])
        for i, j in set(zip(*byte_to_token_maps, strict=True))
    )
    shared_boundaries = sorted(
        set.intersection(
            *(
                set(accumulate(length for _, length in tokens))
                for tokens in tokenizations
            )
        )
    )
    groups = [
        "|".join(
            ",".join(
                str(tokens[index][0]) for index in sorted(set(byte_to_token[start:end]))
            )
            for tokens, byte_to_token in zip(
                tokenizations, byte_to_token_maps, strict=True
            )
        )
        for start, end in pairwise([0, *shared_boundaries])
    ]
    return (
        len(a_tokens),
        len(b_tokens),
        len(groups),
        links.total(),
        ";".join(groups),
        links,
    )


def reference_alignment_scores(rows):
    alignments = [(doc_id, *reference_alignment(text)) for doc_id, text in rows]
    doc_counts = Counter(pair for *_, links in alignments for pair in links)
    max_counts = Counter()
    for (a_id, _), count in doc_counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    for *fields, links in alignments:
        n_best = sum(
            occurrences
            for pair, occurrences in links.items()
            if doc_counts[pair] == max_counts[pair[0]]
        )
        yield *fields, n_best, sum(
            occurrences * doc_counts[pair] for pair, occurrences in links.items()
        )


def corpus():
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(60)))
        for _ in range(400)
    ]
    unalignable_texts = [
        "a▁b",
        f"{generate_text(rng, 900)} ▁ {generate_text(rng, 900)}",
    ]
    return [
        *enumerate([*texts[:200], *unalignable_texts, *texts[200:], "x" * 5000]),
        *make_edge_case_documents(1000),
    ]


@settings(deadline=None)
@given(BOUNDARIES_STRATEGY, BOUNDARIES_STRATEGY, st.integers(1, 90))
def test_merge_path_finds_all_overlaps_and_groups_for_any_segment_size(
    a_ends, b_ends, segment_steps
):
    merged = sorted([*((end, 0) for end in a_ends), *((end, 1) for end in b_ends)])
    expected_crossings = [0, *accumulate(side == 0 for _, side in merged)]
    assert (
        find_diagonal_crossings(
            a_ends, b_ends, np.arange(len(expected_crossings))
        ).tolist()
        == expected_crossings
    )
    expected = [
        (a_index, b_index, sum(end <= a_start for end in set(a_ends) & set(b_ends)))
        for a_index, (a_start, a_end) in enumerate(pairwise([0, *a_ends]))
        for b_index, (b_start, b_end) in enumerate(pairwise([0, *b_ends]))
        if max(a_start, b_start) < min(a_end, b_end)
    ]
    assert (
        list(zip(*find_token_overlaps(a_ends, b_ends, segment_steps), strict=True))
        == expected
    )


@settings(deadline=None, max_examples=1000)
@given(
    st.text(st.characters(codec="utf-8", exclude_characters="▁"))
    | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
)
def test_per_word_encoding_matches_full_text_encoding(text):
    words = WORD.findall(f" {text}") if text else []
    for vocabulary, tokens in zip(vocabularies(), reference_tokens(text), strict=True):
        assert vocabulary.word_by_word
        ids = [token_id for word in words for token_id in vocabulary.encode(word)]
        assert ids == [token_id for token_id, _ in tokens]
        assert (
            b"".join(vocabulary.spellings[token_id] for token_id in ids)
            == "".join(words).encode()
        )


@pytest.mark.parametrize("word_by_word", [True, False])
def test_alignments_match_bytewise_reference(spark, monkeypatch, word_by_word):
    for vocabulary in vocabularies():
        monkeypatch.setattr(vocabulary, "word_by_word", word_by_word)
    rows = corpus()
    docs_df = documents(spark, rows, "links", "groups", "n_a")
    aligned_df = align_tokens(
        docs_df, *vocabularies(), piece_steps=5, chunk_bytes=2000, memo_bytes=20_000
    )
    expected = [(doc_id, *reference_alignment(text)) for doc_id, text in rows]
    assert_rows(
        aligned_df,
        [
            (
                *row[:-1],
                sorted((*pair, occurrences) for pair, occurrences in row[-1].items()),
            )
            for row in expected
        ],
    )


@pytest.mark.parametrize("broadcast_pairs", [0, 40, 10**6])
def test_link_scores_are_independent_of_broadcast_limit(spark, broadcast_pairs):
    rows = corpus()
    aligned_df = with_extra_columns(
        align_tokens(documents(spark, rows), *vocabularies()), "row", "documents"
    )
    assert_rows(
        score_links(aligned_df, broadcast_pairs).drop("row", "documents", "a.b c"),
        reference_alignment_scores(rows),
    )


def test_count_pairs_uses_document_frequency_and_marks_all_ties_as_best(spark):
    links = [[(1, 5, 9), (2, 5, 1)], [(1, 6, 1), (2, 5, 1), (2, 6, 4)], []]
    aligned_df = table(
        spark, "links array<struct<a_id: int, b_id: int, times: int>>", zip(links)
    )
    assert_rows(
        count_pairs(aligned_df),
        [(1, 5, 1, True), (1, 6, 1, True), (2, 5, 2, True), (2, 6, 1, False)],
    )


def test_aligns_large_document_without_truncation(spark):
    sentence = "Unremarkable sentences accumulate, naturally."
    repeats = 500_000
    *counts, groups, links = reference_alignment(sentence)
    aligned_df = align_tokens(
        documents(spark, [(1, " ".join([sentence] * repeats))]), *vocabularies()
    )
    digest = hashlib.md5(";".join([groups] * repeats).encode()).hexdigest()
    pairs = sorted((*pair, count * repeats) for pair, count in links.items())
    summary_df = aligned_df.selectExpr(
        "n_a", "n_b", "n_groups", "n_links", "md5(groups)", "links"
    )
    assert_rows(summary_df, [(*(count * repeats for count in counts), digest, pairs)])


def test_standard_query_hashes_alignment_groups(spark, small_data_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{small_data_dir}/documents.parquet").to_pylist()
    ]
    expected = [
        (
            *counts,
            n_best,
            count_sum,
            groups and hashlib.sha256(groups.encode()).hexdigest(),
        )
        for *counts, groups, n_best, count_sum in reference_alignment_scores(rows)
    ]
    assert_rows(queries.token_alignments(spark, small_data_dir), expected)


def test_empty_input_returns_no_rows(spark):
    assert_rows(score_links(align_tokens(documents(spark, []), *vocabularies())), [])
