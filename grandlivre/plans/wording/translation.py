"""Translation of distinct labels: results, rewrite traces and untranslated text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    get,
    inline,
    lit,
    size,
    split,
    struct,
    transform,
    try_element_at,
    upper,
    when,
)

from grandlivre.functions.rewrite import Rule, rewrite, rewrite_passes, rewrite_steps
from grandlivre.functions.text import word_ngrams, words
from grandlivre.operators.entries import union_entries
from grandlivre.operators.evaluation import computed_once
from grandlivre.plans.wording.distinct_labels import (
    apply_rules_by_target,
    count_labels,
    count_texts,
)
from grandlivre.rulebook import Phase, RuleBook
from grandlivre.schemas import LABELS
from grandlivre.sources.books import Books


def rewrite_distinct_labels(lines: DataFrame, rules: RuleBook) -> DataFrame:
    """Rewrite each distinct label using the main rules for its target."""
    return (
        count_labels(lines)
        .select(
            "target", "label", apply_rules_by_target(rewrite, rules).alias("rewritten")
        )
        .withColumn("changed", col("rewritten") != col("label"))
    )


def translate_distinct_labels(lines: DataFrame, rules: RuleBook) -> DataFrame:
    """Apply main and repair rules to each distinct label, then uppercase and apply polish rules."""

    def apply_phase(phase: Phase, text: Column) -> Column:
        branches = [
            when(col("target") == t, rewrite(text, rules.of(t, phase))) for t in LABELS
        ]
        return coalesce(*branches)

    return (
        rewrite_distinct_labels(lines, rules)
        .withColumn("rewritten", apply_phase(Phase.REPAIRS, col("rewritten")))
        .withColumn("changed", col("rewritten") != col("label"))
        .withColumn("polished", apply_phase(Phase.POLISH, upper("rewritten")))
    )


def trace_rewrites(lines: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per change to each distinct line text, with the text before and after."""
    traced = count_texts(lines).withColumn("steps", rewrite_steps(col("label"), rules))
    changes = transform(
        "steps",
        lambda step, index: struct(
            (index + 1).alias("step"),
            step.seq.alias("seq"),
            coalesce(get("steps", index - 1).text_after, col("label")).alias(
                "text_before"
            ),
            step.text_after.alias("text_after"),
        ),
    )
    return traced.select("label", inline(changes))


def rewrite_to_fixed_point(
    lines: DataFrame, rules: Sequence[Rule], max_passes: int
) -> DataFrame:
    """Rewrite each distinct line text until it converges or ``max_passes`` is reached."""
    passes = col("passes")
    return (
        count_texts(lines)
        .withColumn("passes", rewrite_passes(col("label"), rules, max_passes))
        .select(
            "label",
            coalesce(try_element_at(passes, lit(-1)), "label").alias("final_text"),
            size(passes).alias("changing_passes"),
            (size(passes) < max_passes).alias("stable"),
        )
    )


def find_unchanged_texts(lines: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the distinct line texts that the rules leave unchanged, with their line counts."""
    label = col("label")
    flagged = computed_once(
        count_texts(lines), "untouched", rewrite(label, rules) == label
    )
    return flagged.filter("untouched").drop("untouched")


def count_unchanged_phrases(
    lines: DataFrame, rules: Sequence[Rule], min_lines: int = 5, max_words: int = 3
) -> DataFrame:
    """Count n-grams of up to ``max_words`` words found on ``min_lines`` or more unchanged lines."""
    return (
        find_unchanged_texts(lines, rules)
        .withColumn("words", words(col("label")))
        .select("lines", explode(word_ngrams(col("words"), max_words)).alias("phrase"))
        .groupBy("phrase")
        .agg(F.sum("lines").alias("lines"), count("*").alias("labels"))
        .filter(col("lines") >= min_lines)
        .select("phrase", size(split("phrase", " ")).alias("words"), "lines", "labels")
    )


def rewrite_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct label in the posted and parked exports with its translation."""
    books = Books(spark, data_dir)
    return rewrite_distinct_labels(
        union_entries(books.posted, books.parked), books.rules()
    )


def translate_builtin_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate distinct posted and parked labels with the built-in accounting vocabulary."""
    books = Books(spark, data_dir)
    return translate_distinct_labels(
        union_entries(books.posted, books.parked), RuleBook.builtin()
    )


def translate_legacy_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate distinct labels with the legacy vocabulary (removes slashes, no polish phase)."""
    books = Books(spark, data_dir)
    lines = union_entries(books.posted, books.parked)
    return translate_distinct_labels(lines, RuleBook.builtin("legacy")).drop("polished")


def rewrite_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the translation audit trail for posted line texts."""
    books = Books(spark, data_dir)
    return trace_rewrites(books.posted, books.rules().of("EcritureLib"))


def rewrite_until_stable(
    spark: SparkSession, data_dir: str, max_passes: int = 5
) -> DataFrame:
    """Check idempotence: line texts that change in multiple passes are unsafe to retranslate."""
    books = Books(spark, data_dir)
    return rewrite_to_fixed_point(
        books.posted, books.rules().of("EcritureLib"), max_passes
    )


def untranslated_phrases(
    spark: SparkSession, data_dir: str, min_lines: int = 5
) -> DataFrame:
    """Report recurring untranslated phrases as candidates for new rules."""
    books = Books(spark, data_dir)
    return count_unchanged_phrases(
        books.posted, books.rules().of("EcritureLib"), min_lines
    )
