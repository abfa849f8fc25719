import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import crc32

from tests.builders import get_physical_plan, table
from tests.comparison import assert_rows
from tests.llm.corpus import documents, make_edge_case_documents, generate_text
from zonemeter.llm.exact_duplicates import (
    collapse_whitespace,
    drop_exact_duplicates,
    group_exact_duplicates,
    md5_bytes,
)

# A published MD5 collision pair (Stevens, 2024).
MD5_COLLISION_TEXTS = [
    f"TEXTCOLLBYfGiJUETHQ4h{letter}cKSMd5zYpgqf1YRDhkmxHkhPWptrkoyz28wnI9V0aHeAuaKnak"
    for letter in "AE"
]
INTERNAL_COLUMN_NAMES = "hash", "content", "row", "payload", "word", "bits", "kept"


def weak_hash(content):
    return crc32(content) % 50


def corpus():
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randint(1, 3), 4) for _ in range(300)] + [
        "a crowd"
    ] * 200
    rng.shuffle(texts)
    edge_cases = make_edge_case_documents(1000)
    return [
        *enumerate(texts, -20),
        *edge_cases,
        (999, edge_cases[5][1]),
        (998, edge_cases[5][1] + "."),
        (None, "a crowd"),
    ]


def reference_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append((doc_id, text))
    return [
        sorted(group, key=lambda row: (row[0] is None, row[0]))
        for group in groups.values()
    ]


@pytest.mark.parametrize("content_hash", [md5_bytes, weak_hash])
def test_duplicate_groups_match_direct_text_comparison(spark, content_hash):
    rows = corpus()
    docs_df = documents(spark, rows, *INTERNAL_COLUMN_NAMES).repartition(3)
    expected = [
        (doc_id, group[0][0], len(group), index == 0, "hash", "a.b c")
        for group in reference_duplicate_groups(rows)
        for index, (doc_id, _) in enumerate(group)
    ]
    assert_rows(
        group_exact_duplicates(docs_df, ["hash", "a.b c"], content_hash), expected
    )
    deduplicated_df = drop_exact_duplicates(docs_df, content_hash)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df,
        [
            (*group[0], *INTERNAL_COLUMN_NAMES, "a.b c")
            for group in reference_duplicate_groups(rows)
        ],
    )


def test_hash_collisions_are_resolved_by_byte_comparison(spark):
    assert (
        len({hashlib.md5(text.encode()).digest() for text in MD5_COLLISION_TEXTS}) == 1
    )
    docs_df = documents(
        spark,
        list(
            enumerate([*MD5_COLLISION_TEXTS, MD5_COLLISION_TEXTS[1], "other", "other"])
        ),
    )
    expected = [
        (0, 0, 1, True),
        (1, 1, 2, True),
        (2, 1, 2, False),
        (3, 3, 2, True),
        (4, 3, 2, False),
    ]
    assert_rows(group_exact_duplicates(docs_df), expected)


def test_collapses_only_ascii_whitespace_without_trimming(spark):
    texts = [None, "", " ", "\t", " a  b\r\n\v\fc\n", "a\xa0\x1c\x85  b"]
    result_df = table(spark, "text string", [(text,) for text in texts]).select(
        collapse_whitespace("text")
    )
    assert_rows(result_df, [(re.sub("[ \t-\r]+", " ", text or ""),) for text in texts])


def test_operators_handle_empty_input_and_use_no_python_udfs(spark):
    for operator in group_exact_duplicates, drop_exact_duplicates:
        assert_rows(operator(documents(spark, [])), [])
        assert not re.search(
            "Python|InArrow|InPandas",
            get_physical_plan(operator(documents(spark, [(1, "a"), (2, "a")]))),
        )
