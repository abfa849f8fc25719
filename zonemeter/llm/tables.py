"""Read corpus tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from zonemeter.sources.tables import table_path

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "pages": ("page_id", "url", "html"),
    "embeddings": ("vec_id", "embedding"),
    "benchmark": ("item_id", "text"),
    "labels": ("doc_id", "toxic"),
}


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of a corpus table and validate that its ``REQUIRED_COLUMNS`` are present."""
    df = spark.read.parquet(table_path(data_dir, table))
    if missing := [name for name in REQUIRED_COLUMNS[table] if name not in df.columns]:
        raise ValueError(f"the table {table} lacks the columns {', '.join(missing)}")
    return df
