"""Queries that run each corpus operator with default settings on the tables in a data directory."""

import os
from collections.abc import Callable
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    when,
)

from zonemeter.llm.decontamination import find_contamination
from zonemeter.llm.divergence import audit_sources
from zonemeter.llm.exact_duplicates import collapse_whitespace, group_exact_duplicates
from zonemeter.llm.html_extraction import extract_main_text
from zonemeter.llm.language_model import train_language_model
from zonemeter.llm.near_duplicates import Likeness, group_near_duplicates
from zonemeter.llm.nearest_neighbours import build_index, search_index
from zonemeter.llm.packing import pack_documents
from zonemeter.llm.sharding import shuffle_into_shards
from zonemeter.llm.tables import read_corpus_table
from zonemeter.llm.token_alignment import align_tokens, score_links
from zonemeter.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from zonemeter.llm.url_filters import ALLOW, BLOCK, judge_urls
from zonemeter.llm.vocabularies import ByteLevelVocabulary, PieceVocabulary
from zonemeter.sources.tables import literal_table

URL_RULES = (
    ("net/", BLOCK),
    ("example.net/en/", ALLOW),
    ("example.com/de/", BLOCK),
    ("org/fr/", ALLOW),
)
SHARDS = 8
NEIGHBOURS, QUERY_EVERY = 20, 20
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 2
BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"

# (held-out fold, number of folds) for each model.
LANGUAGE_HOLDOUT = (2, 7)
TOXICITY_HOLDOUT = (0, 5)


def get_reference_sql(query: Callable) -> str | None:
    """Return a query's DuckDB equivalent over views named after the tables, or None if SQL cannot express it."""
    sql_file = resources.files(__package__).joinpath("sql", f"{query.__name__}.sql")
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check fold membership using the CRC-32 of ``doc_id`` cast to a string. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _resolve_tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and the matching rule for each page URL."""
    rules = literal_table(spark, URL_RULES, "rule string, verdict string")
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents uniformly into shards balanced by row count, and return their positions and text checksums."""
    return shuffle_into_shards(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"), SHARDS
    ).select(
        "doc_id",
        (coalesce(octet_length("text"), lit(0)).cast("long") + 1).alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the nearest neighbours of every 20th vector, excluding self-matches."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_EVERY == 0)
    return search_index(build_index(vectors), queries, NEIGHBOURS, skip_own=True)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return benchmark contamination metrics for each document, with a hash of the matching item ids."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, table)
        for table in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on six of the corpus's seven folds."""
    model = train_language_model(
        read_corpus_table(spark, data_dir, "documents"),
        learn=~_in_fold(*LANGUAGE_HOLDOUT),
    )
    return model.score_corpus().select(
        "doc_id",
        (~col("learnt")).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.summary.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences with default settings. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    return pack_documents(
        docs,
        _resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir),
        SEQUENCE_TOKENS,
        END_ID,
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences, with a checksum of its token ids."""
    return pack_for_training(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by linking pairs with a similarity of at least 0.85."""
    return group_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), Likeness(similarity=0.85)
    )


def build_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a toxicity model on ``docs`` using the labels in ``data_dir``, holding out one of five folds."""
    return train_toxicity_model(
        docs,
        read_corpus_table(spark, data_dir, "labels").filter(
            ~_in_fold(*TOXICITY_HOLDOUT)
        ),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted class and whether its label was held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_toxicity(docs, build_toxicity_model(spark, docs, data_dir)).select(
        "doc_id",
        _in_fold(*TOXICITY_HOLDOUT).alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from other sources in its language, and its 50 most overrepresented terms."""
    return audit_sources(read_corpus_table(spark, data_dir, "documents"))


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and return metrics and a hash of the groups."""
    aligned = align_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        ByteLevelVocabulary(_resolve_tokenizer_path(BYTE_LEVEL_FILE, tokenizer_dir)),
        PieceVocabulary(_resolve_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir)),
    )
    groups_hash = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    return score_links(aligned.withColumn("groups", groups_hash)).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        col("groups").alias("groups_sha256"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates after normalizing whitespace, and return the document to keep and the text hash."""
    texts = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", collapse_whitespace("text").alias("text")
    )
    return group_exact_duplicates(
        texts.withColumn("text_sha256", sha2("text", 256)), carry=["text_sha256"]
    )
