"""Reports for locating imbalances: totals by journal and month, and unbalanced documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, get, grouping_id, lit

from grandlivre.functions.amounts import (
    debit_and_credit_totals,
    debit_minus_credit,
    sum_amounts,
)
from grandlivre.functions.dates import format_year_month, month_start
from grandlivre.operators.lookups import lookup_replace
from grandlivre.sources.books import Books

# Aggregation levels of the cube over journal and month, indexed by grouping ID.
SCOPES = ["journal_month", "journal", "month", "all"]


def aggregate_journal_totals(lines: DataFrame, codes: DataFrame) -> DataFrame:
    """Sum debits and credits per journal and posting month, per journal, per month and overall."""
    totals = (
        lines.groupBy(
            "doc_type", month_start("posting_date").alias("month"), "doc_number"
        )
        .agg(count("*").alias("lines"), *debit_and_credit_totals())
        .cube("doc_type", "month")
        .agg(
            get(lit(SCOPES), grouping_id().cast("int")).alias("scope"),
            F.sum("lines").alias("lines"),
            count_distinct("doc_number").alias("documents"),
            sum_amounts("debit").alias("debit"),
            sum_amounts("credit").alias("credit"),
        )
        .select(
            "scope",
            "doc_type",
            format_year_month("month").alias("month"),
            col("doc_type").alias("journal_name"),
            "lines",
            "documents",
            "debit",
            "credit",
            debit_minus_credit().alias("difference"),
        )
    )
    return lookup_replace(totals, "journal_name", codes)


def find_unbalanced_documents(lines: DataFrame) -> DataFrame:
    """Find documents whose amounts do not sum to 0. Null document numbers are grouped together."""
    return (
        lines.groupBy("doc_number", "source")
        .agg(
            count("*").alias("lines"),
            *debit_and_credit_totals(),
            sum_amounts("amount").alias("difference"),
            F.min("posting_date").alias("first_posting"),
        )
        .filter(col("difference") != 0)
    )


def journal_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return debits and credits by journal and month with all subtotals, to locate an imbalance."""
    books = Books(spark, data_dir)
    return aggregate_journal_totals(books.lines, books.codes)


def unbalanced_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report documents causing the balance warning; their differences sum to the ledger's."""
    return find_unbalanced_documents(Books(spark, data_dir).lines)
