"""Helpers for building small test corpora. All text here is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12 34 !?",
    "\x00\x00",
    "naïve 漢字 😀 a b c",
]

# Names that the operators use internally for temporary columns.
CONFLICTING_COLUMN_NAMES = (
    "doc version docs facts row copy words edits cell profile label first start end anchor content"
    " fingerprint place kind size draw spans count odd.name"
).split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ba de fi go ku la me ni po ru sa te"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_documents_df(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with ``CONFLICTING_COLUMN_NAMES`` as extra columns."""
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def with_doc_ids(texts: list[str | None]) -> list[tuple[int, str | None]]:
    return list(enumerate(texts))


def assert_extra_columns_preserved(rows: list) -> None:
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMN_NAMES)
