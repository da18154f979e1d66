"""Helpers for generating synthetic text and test DataFrames."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = [
    consonant + vowel
    for consonant in "bdfgklmnprst"
    for vowel in ("a", "e", "i", "o", "ü")
]

# Column names that the jobs use internally, plus one that requires quoting.
CLASHING_COLUMNS = (
    "digest row row_key spans cuts bytes score verdict queue part ids key keys text_hash class_id "
    "group leaf is_query item_id payload count size toxic a.b"
).split()


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    """Generate random three-syllable words, so that two texts almost never share a shingle."""
    return ["".join(rng.choices(SYLLABLES, k=3)) for _ in range(n_words)]


def table(
    spark: SparkSession, rows, schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Build a DataFrame of up to three partitions, adding columns that clash with internal ones."""
    df = spark.createDataFrame(list(rows), schema).coalesce(3)
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_COLUMNS))


def shingles(words: list[str], width: int = 5) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]
