"""Helpers for generating small synthetic corpora."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

from tests.helpers import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
_SYLLABLES = "ba ko mi ra te su no pe li an wu zé".split()


def generate_words(num_words: int, seed: object) -> list[str]:
    """Generate random pseudo-words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_prose(num_words: int, seed: object) -> str:
    """Generate random text in sentences of up to nine words."""
    words = generate_words(num_words, seed)
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )


def documents(spark: SparkSession, rows, partitions: int = 2) -> DataFrame:
    """Create a documents DataFrame from rows of ID, text and optional language and source."""
    return make_df(spark, list(rows), DOCUMENT_SCHEMA).repartition(partitions)


def with_conflicting_columns(docs_df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's internal columns, plus one with a dotted name."""
    return docs_df.selectExpr(
        "*", *[f"'extra' AS `{name}`" for name in ("row", "a.b", *names)]
    )
