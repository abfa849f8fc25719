"""Build training sequences from raw documents: filter toxicity, deduplicate, decontaminate, then pack.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing the ``labels`` and
``benchmark`` tables. The three filter stages return rows unchanged, whatever their schema. Null or empty text is
scored as an empty string, is never flagged as a duplicate or as contaminated, and is packed as a single end token.
Duplicate rows whose text contains words are reduced to one row, and empty input produces no chunks. No stage
truncates text, so the filters use tens of bytes of worker memory per word while processing a document.
"""

from pyspark.sql import DataFrame, SparkSession

from zonemeter.llm.decontamination import drop_contaminated
from zonemeter.llm.near_duplicates import drop_near_duplicates
from zonemeter.llm.queries import pack_for_training, build_toxicity_model
from zonemeter.llm.storage import stored
from zonemeter.llm.tables import read_corpus_table
from zonemeter.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the documents and drop the ones it flags."""
    return drop_toxic(docs, build_toxicity_model(spark, docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (five-word shingles, similarity threshold 0.8)."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with less than 5% benchmark overlap."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each chunk with its token IDs and position."""
    return pack_for_training(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
