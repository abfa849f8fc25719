"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import table

DOCUMENTS_SCHEMA = "doc_id long, text string"


def words(rng: random.Random, num_words: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(words(rng, num_words, vocab_size))


def make_edge_case_documents(first_id: int) -> list[tuple]:
    """Return rows covering null, empty, blank and very long text, special characters, and duplicate and null IDs."""
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "ÉA é\xa0b \x00 😀\x1c<|endoftext|>",
        generate_text(random.Random(0), 60_000),
    ]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        rows[0],
        rows[3],
        (first_id + 3, "the same id, another text"),
        (None, "no id at all"),
        (None, None),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], *colliding_columns: str
) -> DataFrame:
    """Create a documents DataFrame, adding columns that collide with operator internals and one that needs quoting."""
    return with_extra_columns(table(spark, DOCUMENTS_SCHEMA, rows), *colliding_columns)


def with_extra_columns(df: DataFrame, *column_names: str) -> DataFrame:
    return df.withColumns({name: lit(name) for name in (*column_names, "a.b c")})


def split_ascii_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()
