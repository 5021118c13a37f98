"""Column profiling and source reconciliation for the ledger exports before a run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, length, lit, unix_date, when

from grandlivre.functions.amounts import debit_and_credit_totals
from grandlivre.functions.dates import in_fiscal_window
from grandlivre.functions.text import is_blank, is_numeric_label
from grandlivre.operators.entries import union_entries
from grandlivre.operators.evaluation import ensure_parallelism
from grandlivre.operators.joins import keyed_join
from grandlivre.plans.audit.job import DEFAULT_YEAR
from grandlivre.schemas import DATE, LINE_COLUMNS, LINE_FIELDS, TEXT, Field
from grandlivre.sources.books import Books


def profile_columns(posted: DataFrame, parked: DataFrame) -> DataFrame:
    """Compute exact statistics per ledger column for both tables, even if empty, in one scan."""
    value = col("value")
    is_text = col("column_name").isin(
        [field.name for field in LINE_FIELDS if field.type == TEXT]
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    def cast_to_string(field: Field) -> Column:
        # Epoch days preserve distinct counts and are much cheaper to cast to string than dates.
        column = unix_date(field.name) if field.type == DATE else col(field.name)
        return column.cast("string").alias(field.name)

    value_counts = (
        union_entries(posted, parked)
        .unpivot(
            "source", list(map(cast_to_string, LINE_FIELDS)), "column_name", "value"
        )
        .groupBy("source", "column_name", "value")
        .count()
    )
    zero_counts = (
        posted.sparkSession.tvf.explode(lit(["posted", "parked"]))
        .toDF("source")
        .select("source", explode(lit(LINE_COLUMNS)), lit(None), lit(0))
    )
    return (
        value_counts.union(zero_counts)
        .groupBy("source", "column_name")
        .agg(
            F.sum("count").alias("lines"),
            count_rows_where(value.isNull()).alias("null_count"),
            count(value).alias("distinct_count"),
            when(is_text, count_rows_where(is_text & is_blank(value))).alias(
                "blank_count"
            ),
            when(is_text, count_rows_where(is_text & is_numeric_label(value))).alias(
                "numeric_count"
            ),
            when(is_text, F.max(length(value))).cast("long").alias("max_length"),
        )
    )


def reconcile(
    posted: DataFrame, parked: DataFrame, opening: DataFrame, year: str
) -> DataFrame:
    """Count and total rows by source and outcome: 'kept' or the first matching exclusion reason."""
    posted_numbers = posted.select(
        "doc_number", lit(True).alias("superseded")
    ).distinct()
    balances = opening.select(
        lit("opening").alias("source"), col("balance").alias("amount")
    )
    outcome = (
        when(col("superseded"), "superseded")
        .when(col("amount").isNull(), "no_amount")
        .when(col("source") == "opening", "kept")
        .when(in_fiscal_window(col("posting_date"), year), "kept")
        .otherwise("outside_year")
    )
    return (
        union_entries(posted, keyed_join(parked, posted_numbers, "doc_number"))
        .unionByName(balances, allowMissingColumns=True)
        .groupBy("source", outcome.alias("outcome"))
        .agg(count("*").alias("lines"), *debit_and_credit_totals())
    )


def ledger_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values, blanks and lengths for each column of both exports."""
    books = Books(spark, data_dir)
    return profile_columns(ensure_parallelism(books.posted), books.parked)


def source_reconciliation(
    spark: SparkSession, data_dir: str, year: str = DEFAULT_YEAR
) -> DataFrame:
    """Reconcile all source rows and amounts. The 'kept' rows make up the year's audit file."""
    books = Books(spark, data_dir)
    return reconcile(books.posted, books.parked, books.opening_balances, year)
