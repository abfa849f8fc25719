"""Validate the standard corpus queries on the sample tables against reference SQL, brute force or held-out data."""

import html
import re
import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest

from tests.comparison import assert_rows
from zonemeter.llm import queries
from zonemeter.llm.tables import REQUIRED_COLUMNS, read_corpus_table


def read(data_dir, table_name):
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


@pytest.mark.parametrize(
    "query",
    [
        queries.url_verdicts,
        queries.benchmark_overlap,
        queries.source_divergence,
        queries.exact_duplicate_groups,
    ],
)
def test_query_matches_reference_sql(spark, small_data_dir, query):
    connection = duckdb.connect()
    for table_name in REQUIRED_COLUMNS:
        connection.execute(
            f"CREATE VIEW {table_name} AS SELECT * FROM '{small_data_dir}/{table_name}.parquet'"
        )
    expected = connection.sql(queries.get_reference_sql(query)).to_arrow_table()
    actual_df = query(spark, small_data_dir)
    assert actual_df.columns == expected.column_names
    assert_rows(actual_df, expected.to_pylist())


def test_document_shards_preserve_every_text(spark, small_data_dir):
    shards_pdf = (
        queries.document_shards(spark, small_data_dir)
        .toPandas()
        .merge(read(small_data_dir, "documents"))
    )
    assert shards_pdf.text_crc32.tolist() == [
        zlib.crc32(text.encode()) for text in shards_pdf.text
    ]
    assert shards_pdf["size"].tolist() == [
        len(text.encode()) + 1 for text in shards_pdf.text
    ]
    assert sorted(zip(shards_pdf.slot, shards_pdf.shard, strict=True)) == [
        divmod(i, 8) for i in range(len(shards_pdf))
    ]


def test_embedding_neighbours_meet_recall_target(spark, data_dir):
    vectors = read(data_dir, "embeddings").set_index("vec_id").embedding
    matrix = np.stack(vectors).astype(float)
    actual = (
        queries.embedding_neighbours(spark, data_dir)
        .toPandas()
        .groupby("query_id")
        .vec_id.agg(set)
    )
    assert set(actual.index) == {vec_id for vec_id in vectors.index if vec_id % 20 == 0}
    exact = {
        query_id: pd.Series(matrix @ vectors[query_id], vectors.index)
        .drop(query_id)
        .nlargest(20)
        for query_id in actual.index
    }
    assert (
        np.mean(
            [
                len(ids & set(exact[query_id].index)) / 20
                for query_id, ids in actual.items()
            ]
        )
        >= 0.95
    )


def test_language_model_beats_unigram_baseline_on_held_out_texts(spark, data_dir):
    scores_pdf = queries.language_model_scores(spark, data_dir).toPandas()
    assert scores_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in scores_pdf.doc_id
    ]
    assert set(scores_pdf.train_tokens) == {
        scores_pdf[~scores_pdf.held_out].n_tokens.sum()
    }
    assert (
        0.9 * scores_pdf[scores_pdf.held_out].base_score.sum()
        < scores_pdf[scores_pdf.held_out].score.sum()
        < 0
    )


def test_page_texts_match_article_blocks(spark, data_dir):
    def extract_article(page_html):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        return text, len(text)

    expected = [
        (page.page_id, page.url, *extract_article(page.html))
        for page in read(data_dir, "pages").itertuples()
    ]
    assert_rows(queries.page_texts(spark, data_dir), expected)


def test_toxicity_classifier_meets_f1_target_on_held_out_labels(spark, data_dir):
    scores_pdf = (
        queries.toxicity_scores(spark, data_dir)
        .toPandas()
        .merge(read(data_dir, "labels"))
    )
    held_out_pdf = scores_pdf[
        [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores_pdf.doc_id]
    ]
    assert held_out_pdf.held_out.sum() == scores_pdf.held_out.sum() == len(held_out_pdf)
    assert (
        2 * (held_out_pdf.predicted & held_out_pdf.toxic).sum()
        >= 0.8 * (held_out_pdf.predicted + held_out_pdf.toxic).sum()
    )


def test_rejects_table_with_missing_column(spark, tmp_path):
    pd.DataFrame({"doc_id": [1]}).to_parquet(tmp_path / "documents.parquet")
    with pytest.raises(ValueError, match="lacks the columns text"):
        read_corpus_table(spark, str(tmp_path), "documents")
