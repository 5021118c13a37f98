"""Validation of the final audit file and comparison of the legacy and current profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    size,
    struct,
    upper,
    when,
)

from grandlivre.functions.text import WHITE_SPACE, is_blank, concat_null_as_empty
from grandlivre.operators.evaluation import computed_once, ensure_parallelism
from grandlivre.operators.layout import final_columns
from grandlivre.operators.lookups import UNMAPPED_PREFIX, Maps
from grandlivre.operators.profiles import CURRENT, LEGACY
from grandlivre.rulebook import RuleBook
from grandlivre.schemas import AUDIT_DATES, AUDIT_TEXTS, LABELS
from grandlivre.sinks.publishing import publish_table
from grandlivre.sources.books import Books
from grandlivre.workspace import output_folder

REQUIRED_TEXT_COLUMNS = (
    "JournalCode",
    "EcritureNum",
    "CompteNum",
    "CompteLib",
    *LABELS,
)


def failure_conditions() -> dict[str, Column]:
    """Map each check name to a predicate that is true when an entry fails the check."""
    return {
        **{
            f"missing_{c}": col(c).isNull() | is_blank(col(c))
            for c in REQUIRED_TEXT_COLUMNS
        },
        **{f"missing_{c}": col(c).isNull() for c in AUDIT_DATES},
        "unmapped_account": col("CompteNum").startswith(UNMAPPED_PREFIX),
        "zero_amount": (col("Debit") == 0) & (col("Credit") == 0),
        "separator_in_value": concat_null_as_empty(*map(col, AUDIT_TEXTS)).rlike(
            r"[|\r\n]"
        ),
        "label_characters": concat_null_as_empty(*map(col, LABELS)).rlike(
            rf"[^A-Z0-9\-{WHITE_SPACE}]"
        ),
    }


def validate(entries: DataFrame, failures_path: str) -> DataFrame:
    """Publish the failing entries with their ``failed_checks``, and count failures per check."""
    conditions = failure_conditions()
    failed = array_compact(
        array(*[when(cond, name) for name, cond in conditions.items()])
    )
    checked = computed_once(entries, "failed_checks", failed)
    failures = publish_table(checked.filter(size("failed_checks") > 0), failures_path)
    failure_counts = (
        failures.select(explode("failed_checks").alias("check_name"), "EcritureNum")
        .groupBy("check_name")
        .agg(
            count("*").alias("failing_lines"),
            count_distinct("EcritureNum").alias("failing_documents"),
        )
    )
    checks = entries.sparkSession.tvf.explode(lit(list(conditions))).toDF("check_name")
    return checks.join(failure_counts, "check_name", "left").fillna(0)


def compare_profiles(
    lines: DataFrame, maps: Maps, legacy_rules: RuleBook, current_rules: RuleBook
) -> DataFrame:
    """Count lines per pair of labels that differ between the profiles, ignoring case.

    Both profiles are applied sequentially to the same row because lines have no unique join key.
    """
    legacy_columns = {name: f"legacy_{name}" for name in LABELS}
    with_legacy = LEGACY.entries(lines, maps, legacy_rules).withColumnsRenamed(
        legacy_columns
    )
    label_pairs = [
        struct(
            lit(name).alias("target"),
            col(legacy_columns[name]).alias("legacy_label"),
            col(name).alias("current_label"),
        )
        for name in LABELS
    ]
    return (
        CURRENT.entries(with_legacy, maps, current_rules)
        .select(inline(array(*label_pairs)))
        .filter(~upper("legacy_label").eqNullSafe(col("current_label")))
        .groupBy("target", "legacy_label", "current_label")
        .agg(count("*").alias("lines"))
    )


def audit_file_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the audit file lines and documents that fail each pre-delivery check."""
    books = Books(spark, data_dir)
    entries = CURRENT.entries(
        ensure_parallelism(books.lines, books.posted), books.maps, books.rules()
    )
    failures_path = output_folder(spark, "audit_file_validation", output_dir)
    return validate(final_columns(entries), failures_path)


def audit_profile_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report labels that change when a company migrates from the legacy to the current profile."""
    books = Books(spark, data_dir)
    lines = ensure_parallelism(books.lines, books.posted)
    return compare_profiles(
        lines, books.maps, books.rules(LEGACY.name), books.rules(CURRENT.name)
    )
