"""Information loss caused by label translation and cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    length,
    regexp_replace,
    replace,
    upper,
)

from grandlivre.functions.text import BASIC_CHARACTERS, FOLDED_ACCENTS, character_ngrams
from grandlivre.operators.evaluation import ensure_parallelism
from grandlivre.operators.profiles import CURRENT
from grandlivre.plans.wording.distinct_labels import unpivot_labels
from grandlivre.sources.books import Books


def count_removed_characters(lines: DataFrame) -> DataFrame:
    """Count the characters that cleaning removes from uppercased labels, per target."""
    removed_chars = regexp_replace(
        upper("label"), f"[{BASIC_CHARACTERS}{FOLDED_ACCENTS}]+", ""
    )
    char_count = length("lost") - length(replace("lost", "symbol"))
    return (
        unpivot_labels(lines)
        .groupBy("target", removed_chars.alias("lost"))
        .agg(count("*").alias("lines"))
        .withColumn("symbol", explode(array_distinct(character_ngrams(col("lost"), 1))))
        .groupBy("target", F.ascii("symbol").alias("code_point"), "symbol")
        .agg(
            F.sum(col("lines") * char_count).alias("occurrences"),
            F.sum("lines").alias("lines"),
        )
    )


def find_label_collisions(entries: DataFrame) -> DataFrame:
    """Find final entry labels produced by more than one distinct line text."""
    return (
        entries.filter(col("text").isNotNull())
        .groupBy("EcritureLib", "text")
        .count()
        .groupBy("EcritureLib")
        .agg(
            count("EcritureLib").alias("source_texts"),
            F.sum("count").alias("lines"),
            F.min("text").alias("first_text"),
            F.max("text").alias("last_text"),
        )
        .filter(col("source_texts") > 1)
    )


def lost_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report characters in posted labels that cleaning would remove rather than normalize."""
    return count_removed_characters(ensure_parallelism(Books(spark, data_dir).posted))


def label_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report distinct line texts that map to the same label in the audit file."""
    books = Books(spark, data_dir)
    lines = ensure_parallelism(books.lines, books.posted)
    return find_label_collisions(CURRENT.entries(lines, books.maps, books.rules()))
