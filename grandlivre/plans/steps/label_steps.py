"""Previews of the text steps: each distinct posted label, its line count and the ``result``."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, upper

from grandlivre.functions import text
from grandlivre.functions.rewrite import Rule, rewrite
from grandlivre.operators import labels
from grandlivre.plans.wording.distinct_labels import apply_rules_by_target, count_labels
from grandlivre.rulebook import Phase
from grandlivre.sources.books import Books


def is_numeric_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag numeric-only labels, which the audit job replaces."""
    return _preview_step(Books(spark, data_dir), text.is_numeric_label)


def collapse_blanks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse consecutive spaces in each label."""
    return _preview_step(Books(spark, data_dir), text.collapse_blanks)


def strip_leading_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip leading digits from each label."""
    return _preview_step(Books(spark, data_dir), text.strip_leading_digits)


def strip_leading_blanks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip leading whitespace from each label."""
    return _preview_step(Books(spark, data_dir), text.strip_leading_blanks)


def strip_leading_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip everything before the first letter, number or underscore in each label."""
    return _preview_step(Books(spark, data_dir), text.strip_leading_symbols)


def strip_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove null placeholder tokens from each label."""
    return _preview_step(Books(spark, data_dir), text.strip_null_tokens)


def upper_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each label to uppercase."""
    return _preview_step(Books(spark, data_dir), upper)


def whole_cell_ampersand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spell out labels that consist of a single ampersand."""
    return _preview_step(Books(spark, data_dir), text.whole_cell_ampersand)


def fold_accents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip accents from the supported uppercase letters in each label."""
    return _preview_step(Books(spark, data_dir), text.fold_accents)


def keep_basic_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restrict each label to the characters allowed in the audit file."""
    return _preview_step(Books(spark, data_dir), text.keep_basic_chars)


def working_meals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each label ``translated`` and upper-cased, and then with its working meals repaired."""
    books = Books(spark, data_dir)
    return (
        count_labels(books.posted)
        .withColumn("translated", upper(apply_rules_by_target(rewrite, books.rules())))
        .withColumn("result", labels.working_meals(col("translated")))
    )


def masked_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the main-phase dictionary rules (masked and mark rules) to each label."""

    def apply_masked_rules(label: Column, rules: Sequence[Rule]) -> Column:
        return rewrite(
            label, [rule for rule in rules if rule.is_masked or rule.kind == "mark"]
        )

    return _preview_rules(Books(spark, data_dir), apply_masked_rules, Phase.MAIN)


def ordered_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the main-phase rules to each label, excluding masked dictionary rules."""

    def apply_unmasked_rules(label: Column, rules: Sequence[Rule]) -> Column:
        return rewrite(label, [rule for rule in rules if not rule.is_masked])

    return _preview_rules(Books(spark, data_dir), apply_unmasked_rules, Phase.MAIN)


def late_journal_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the repair-phase rules to each label."""
    return _preview_rules(Books(spark, data_dir), rewrite, Phase.REPAIRS)


def polish_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uppercase each label and apply only the polish-phase rules."""

    def apply_polish_rules(label: Column, rules: Sequence[Rule]) -> Column:
        return rewrite(upper(label), rules)

    return _preview_rules(Books(spark, data_dir), apply_polish_rules, Phase.POLISH)


def _preview_step(books: Books, step: Callable[[Column], Column]) -> DataFrame:
    return count_labels(books.posted).withColumn("result", step(col("label")))


def _preview_rules(
    books: Books, step: Callable[[Column, Sequence[Rule]], Column], phase: Phase
) -> DataFrame:
    return count_labels(books.posted).withColumn(
        "result", apply_rules_by_target(step, books.rules(), phase)
    )
