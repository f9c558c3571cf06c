"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ka lo mi ren tu vas né ßo pi dor el fa gu shi ob zem".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words, varied enough that texts with different seeds share no phrase."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_words(text: str, *positions: int, mark: str = "other") -> str:
    """Replace the word at each given position with `mark` followed by that position."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"{mark}{position}"
    return " ".join(words)


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with at most three partitions."""
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)


def index_by_doc_id(df: DataFrame) -> dict:
    """Collect the rows into a dict keyed by `doc_id`."""
    return {row["doc_id"]: row for row in df.collect()}
