import os
import random
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.builders import table
from tests.comparison import assert_rows, collect_sorted_rows
from tests.llm.corpus import documents, make_edge_case_documents, generate_text
from zonemeter.llm.packing import (
    assemble_sequences,
    first_fit_decreasing,
    pack_documents,
)
from zonemeter.llm.queries import packed_pieces
from zonemeter.llm.tokenizing import TextEncoder

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    *"aZsJéÑßİΣ7'.,!-̸̌\xa0\x1c\x00 \n\v😀",
    "'ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def plain_tokenizer(name):
    return Tokenizer.from_file(get_tokenizer_path(name))


@cache
def encoder(name):
    return TextEncoder(get_tokenizer_path(name), memo_bytes=8000)


def ids_to_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def reference_token_ids(text, name=WORD_BPE):
    return plain_tokenizer(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encoder_matches_reference_tokenizer(name, texts):
    assert encoder(name).word_by_word == (name == WORD_BPE)
    assert encoder(name).encode(pa.array(texts, pa.string())) == [
        ids_to_bytes(reference_token_ids(text, name)) for text in texts
    ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=40))
def test_first_fit_decreasing_matches_linear_scan(lengths):
    bin_loads, expected = [0] * len(lengths), {}
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        bin_index = next(
            i for i, load in enumerate(bin_loads) if load + lengths[item] <= 20
        )
        expected[item] = bin_index, bin_loads[bin_index]
        bin_loads[bin_index] += lengths[item]
    assert dict(enumerate(first_fit_decreasing(lengths, 20))) == expected


def test_packs_each_token_exactly_once_with_high_utilisation(spark):
    rng = random.Random(7)
    rows = [
        *((doc_id, generate_text(rng, rng.randrange(80))) for doc_id in range(600)),
        *make_edge_case_documents(1000),
    ]
    docs_df = documents(spark, rows, "group", "length", "offset")
    options = {
        "capacity": 256,
        "end_id": 2,
        "group_documents": 250,
        "task_tokens": 100_000,
    }
    pieces = collect_sorted_rows(
        pack_documents(docs_df, get_tokenizer_path(WORD_BPE), **options)
    )
    expected = Counter(
        (
            doc_id,
            start,
            len(ids[start : start + 256]),
            len(ids),
            ids_to_bytes(ids[start : start + 256]),
        )
        for doc_id, ids in (
            (doc_id, [*reference_token_ids(text), 2]) for doc_id, text in rows
        )
        for start in range(0, len(ids), 256)
    )
    assert Counter((*piece[:4], piece[6]) for piece in pieces) == expected
    sequence_lengths = Counter()
    for _, _, length, _, sequence_id, offset, _ in sorted(
        pieces, key=lambda piece: piece[5]
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) == 256
    assert sequence_lengths.total() > 0.99 * 256 * len(sequence_lengths)
    assert_rows(
        pack_documents(docs_df.repartition(3), get_tokenizer_path(WORD_BPE), **options),
        pieces,
    )


def test_heavily_duplicated_row_does_not_skew_groups(spark):
    rng = random.Random(8)
    rows = [
        *((doc_id, generate_text(rng, 5)) for doc_id in range(1000)),
        *[(7, "again and again")] * 1000,
    ]
    docs_df = documents(spark, rows, "copy", "copies", "owner")
    options = {"capacity": 64, "group_documents": 200}
    pieces = collect_sorted_rows(
        pack_documents(docs_df, get_tokenizer_path(WORD_BPE), end_id=2, **options)
    )
    expected = Counter(
        (doc_id, ids_to_bytes([*reference_token_ids(text), 2])) for doc_id, text in rows
    )
    assert Counter((piece[0], piece[6]) for piece in pieces) == expected
    assert max(Counter(piece[4] >> 32 for piece in pieces).values()) < 260
    assert_rows(
        pack_documents(
            docs_df.repartition(3), get_tokenizer_path(WORD_BPE), end_id=2, **options
        ),
        pieces,
    )


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    pieces = [
        (1, 2, 1, ids_to_bytes([7])),
        (1, 0, 2, ids_to_bytes([5, 6])),
        (2, 0, 4, ids_to_bytes([1, 2, 3, 4])),
    ]
    schema = "sequence_id long, offset long, length long, token_ids binary"
    sequences_df = assemble_sequences(
        table(spark, schema, pieces), capacity=6, pad_id=300
    )
    assert_rows(
        sequences_df,
        [
            (1, 3, ids_to_bytes([5, 6, 7, 300, 300, 300])),
            (2, 4, ids_to_bytes([1, 2, 3, 4])),
        ],
    )


def test_standard_query_checksums_token_ids_of_each_piece(spark, data_dir):
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    expected = [
        (
            doc_id,
            start,
            len(ids[start : start + 4096]),
            zlib.crc32(ids_to_bytes(ids[start : start + 4096])),
            len(ids),
        )
        for doc_id, ids in (
            (row["doc_id"], [*reference_token_ids(row["text"]), 2]) for row in rows
        )
        for start in range(0, len(ids), 4096)
    ]
    assert_rows(packed_pieces(spark, data_dir).drop("sequence_id", "offset"), expected)


def test_empty_input_returns_no_pieces(spark):
    assert_rows(
        pack_documents(documents(spark, []), get_tokenizer_path(WORD_BPE), 16, 2), []
    )
