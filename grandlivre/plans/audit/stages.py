"""Intermediate outputs of each audit job stage, for inspection or standalone use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from grandlivre import schemas
from grandlivre.functions.text import sanitize
from grandlivre.operators import entries, labels, layout
from grandlivre.operators.balance import balance_totals, warn_if_unbalanced
from grandlivre.operators.evaluation import ensure_parallelism
from grandlivre.operators.ordering import global_ranks
from grandlivre.plans.audit.job import DEFAULT_YEAR
from grandlivre.sinks.publishing import publish_table
from grandlivre.sources.books import Books
from grandlivre.workspace import materialize, output_folder


def combine_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all posted lines with the parked lines of documents that were never posted."""
    books = Books(spark, data_dir)
    return entries.combine_posted_and_parked(
        books.read(schemas.POSTED_WITH_CURRENCIES),
        books.read(schemas.PARKED_WITH_CURRENCIES),
    )


def transform_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the untranslated audit layout, with accounts, vendors and journals mapped."""
    books = Books(spark, data_dir)
    return layout.final_columns(layout.transform(books.lines, books.maps))


def translate_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit layout with labels translated into French but not yet cleaned."""
    books = Books(spark, data_dir)
    audit_df = layout.transform(
        ensure_parallelism(books.lines, books.posted), books.maps
    )
    return layout.final_columns(labels.translate(audit_df, books.rules(), books.codes))


def clean_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit layout with cleaned, untranslated labels, for a ledger already in French."""
    books = Books(spark, data_dir)
    audit_df = layout.transform(
        ensure_parallelism(books.lines, books.posted), books.maps
    )
    return layout.final_columns(
        labels.clean_entry_labels(labels.upper_labels(audit_df), books.codes)
    )


def fiscal_window(
    spark: SparkSession, data_dir: str, year: str = DEFAULT_YEAR
) -> DataFrame:
    """Filter posted lines to a financial year."""
    return entries.fiscal_window(Books(spark, data_dir).posted, year)


def balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger's total debits and credits, logging a warning if they differ."""
    debit_credit = layout.abs_credit(
        layout.debit_credit_split(Books(spark, data_dir).lines)
    )
    totals = materialize(balance_totals(debit_credit))
    warn_if_unbalanced(totals)
    return totals


def number_lines(lines: DataFrame) -> DataFrame:
    """Sort lines by document number and assign gapless entry and line numbers."""
    renames = {
        "dense_rank": "entry_no",
        "rank": "first_line_no",
        "row_number": "line_no",
    }
    return global_ranks(lines, "doc_number").withColumnsRenamed(renames)


def sort_entries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the ledger in line order, with gapless entry and line numbers."""
    lines = Books(spark, data_dir).lines.select("doc_number", "gl_account", "amount")
    return publish_table(
        number_lines(lines), output_folder(spark, "sort_entries", output_dir)
    )


def sanitize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanitize long free-text values using the same character rules as the labels."""
    texts = ensure_parallelism(Books(spark, data_dir).read(schemas.FREE_TEXTS))
    cleaned = texts.select("doc_id", sanitize(col("text")).alias("cleaned"))
    return cleaned.withColumn("cleaned_length", length("cleaned").cast("long"))
