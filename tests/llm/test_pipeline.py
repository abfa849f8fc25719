"""Test the pipeline stages individually and end to end on a synthetic corpus with made-up toxic terms."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.builders import build_arrow_table
from tests.comparison import assert_rows, collect_sorted_rows
from tests.llm.corpus import documents, make_edge_case_documents, generate_text


@pytest.fixture
def folder_with(spark, tmp_path):
    def write_tables(docs, labels=(), items=()):
        documents(spark, docs, "row", "group", "toxicity").write.parquet(
            str(tmp_path / "documents.parquet")
        )
        pq.write_table(
            build_arrow_table("doc_id long, toxic int", labels),
            tmp_path / "labels.parquet",
        )
        pq.write_table(
            build_arrow_table("item_id long, text string", items),
            tmp_path / "benchmark.parquet",
        )
        return str(tmp_path)

    return write_tables


@pytest.fixture
def planted(folder_with):
    rng = random.Random(11)
    clean = [(doc_id, generate_text(rng, 60, 300)) for doc_id in range(200)]
    benchmark_text = generate_text(rng, 20)
    toxic = [
        (doc_id, f"grobnak {generate_text(rng, 60, 300)} grobnak")
        for doc_id in range(200, 240)
    ]
    duplicates = [(300, clean[0][1]), (301, f"{clean[1][1]} more"), clean[2]]
    contaminated = [(400, f"{generate_text(rng, 50, 300)} {benchmark_text}")]
    labels = [(doc_id, 0) for doc_id in range(100)] + [
        (doc_id, 1) for doc_id in range(200, 225)
    ]
    return folder_with(
        clean + toxic + duplicates + contaminated + make_edge_case_documents(500),
        labels,
        [(1, benchmark_text)],
    )


@pytest.mark.parametrize(
    ("stage", "removed"),
    [
        ("toxicity", range(200, 240)),
        ("near_duplicates", [2, 300, 301, 503]),
        ("decontamination", [400]),
    ],
)
def test_filter_stage_removes_only_targeted_rows_and_preserves_columns(
    spark, planted, stage, removed
):
    docs_df = spark.read.parquet(f"{planted}/documents.parquet")
    before = Counter(collect_sorted_rows(docs_df))
    after = Counter(
        collect_sorted_rows(
            dict(corpus_pipeline.STAGES)[stage](spark, docs_df, planted)
        )
    )
    assert after <= before
    assert sorted(row[0] for row in (before - after).elements()) == list(removed)


def test_packing_stage_emits_first_piece_for_every_row(spark, planted):
    docs_df = spark.read.parquet(f"{planted}/documents.parquet")
    pieces_df = corpus_pipeline.pack(spark, docs_df, planted)
    assert_rows(
        pieces_df.filter("start = 0").select("doc_id"),
        collect_sorted_rows(docs_df.select("doc_id")),
    )


def test_pipeline_processes_large_document_without_truncation(spark, folder_with):
    text = " ".join(
        random.Random(12).choices(
            "the of and house water small green people".split(), k=4_000_000
        )
    )
    pieces_df = corpus_pipeline.run(
        spark, folder_with([(1, text), (2, "short")], items=[(1, text[-200:])])
    )
    assert_rows(pieces_df.groupBy("doc_id").sum("length"), [(1, 4_000_001), (2, 2)])


def test_pipeline_applies_all_filters_and_packs_remaining_rows(spark, planted):
    pieces_df = corpus_pipeline.run(spark, planted)
    expected = [*range(200), *range(500, 506), 500, 503, None, None]
    assert_rows(
        pieces_df.filter("start = 0").select("doc_id"),
        [(doc_id,) for doc_id in expected],
    )
    assert max(
        collect_sorted_rows(pieces_df.selectExpr("offset + length AS fill"))
    ) == (4096,)


def test_pipeline_handles_empty_input(spark, folder_with):
    assert_rows(corpus_pipeline.run(spark, folder_with([])), [])
