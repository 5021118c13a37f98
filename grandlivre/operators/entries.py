"""Combine and filter the line items that make up the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from grandlivre.functions.dates import in_fiscal_window
from grandlivre.operators.joins import keyed_join


def filter_unposted_parked(parked: DataFrame, posted: DataFrame) -> DataFrame:
    """Return parked lines whose document was never posted, using a null-safe anti join."""
    return keyed_join(
        parked, posted.select("doc_number").distinct(), "doc_number", "anti"
    )


def union_entries(posted: DataFrame, parked: DataFrame) -> DataFrame:
    """Union posted and parked lines by column name, adding a leading ``source`` column."""
    return posted.select(lit("posted").alias("source"), "*").unionByName(
        parked.select(lit("parked").alias("source"), "*"), allowMissingColumns=True
    )


def combine_posted_and_parked(posted: DataFrame, parked: DataFrame) -> DataFrame:
    """Return all posted lines plus the parked lines not superseded by a posted document."""
    return union_entries(posted, filter_unposted_parked(parked, posted))


def drop_null_amount(lines: DataFrame) -> DataFrame:
    """Drop lines with a null amount (noted items)."""
    return lines.filter(col("amount").isNotNull())


def fiscal_window(
    lines: DataFrame, year: str, date_column: str = "posting_date"
) -> DataFrame:
    """Filter lines to a fiscal year's date window, based on each line's own date."""
    return lines.filter(in_fiscal_window(col(date_column), year))
