"""Aging of parked documents and reconciliation with their posted versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    lit,
    when,
)

from grandlivre.functions.amounts import (
    to_total_decimal,
    debit_and_credit_totals,
    sum_amounts,
)
from grandlivre.operators.entries import filter_unposted_parked, union_entries
from grandlivre.operators.joins import keyed_join
from grandlivre.sources.books import Books


def compute_parked_aging(posted: DataFrame, parked: DataFrame, as_of: str) -> DataFrame:
    """Compute each unposted document's totals and its age in days on ``as_of`` (yyyy-MM-dd)."""
    documents = parked.groupBy("doc_number").agg(
        count("*").alias("lines"),
        count_if(col("amount").isNull()).alias("noted_lines"),
        *debit_and_credit_totals(),
        F.min("entry_date").alias("first_entry"),
    )
    age_days = datediff(lit(as_of).cast("date"), "first_entry")
    return filter_unposted_parked(documents, posted).withColumn("age_days", age_days)


def compare_posted_with_parked(posted: DataFrame, parked: DataFrame) -> DataFrame:
    """Find per-account amount mismatches for documents that are both parked and posted."""

    def semi_join(left: DataFrame, right: DataFrame) -> DataFrame:
        lines = left.select("doc_number", "gl_account", "amount").dropna(
            subset="doc_number"
        )
        return keyed_join(
            lines, right.select("doc_number").distinct(), "doc_number", "semi"
        )

    is_posted = col("source") == "posted"
    amount = col("amount")
    parked_amount = sum_amounts(when(~is_posted, amount))
    posted_amount = sum_amounts(when(is_posted, amount))
    found_in = when(bool_and(is_posted), "posted").when(bool_or(is_posted), "both")
    return (
        union_entries(semi_join(posted, parked), semi_join(parked, posted))
        .groupBy("doc_number", "gl_account")
        .agg(
            parked_amount.alias("parked_amount"),
            posted_amount.alias("posted_amount"),
            to_total_decimal(posted_amount - parked_amount).alias("difference"),
            found_in.otherwise("parked").alias("found_in"),
        )
        .filter(col("difference") != 0)
    )


def parked_item_ageing(
    spark: SparkSession, data_dir: str, as_of: str = "2019-12-31"
) -> DataFrame:
    """Report the amounts and age of parked documents that have not been posted."""
    books = Books(spark, data_dir)
    return compute_parked_aging(books.posted, books.parked, as_of)


def parked_posted_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report differences between posted documents and the parked drafts they supersede."""
    books = Books(spark, data_dir)
    return compare_posted_with_parked(books.posted, books.parked)
