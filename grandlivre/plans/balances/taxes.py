"""Value-added tax (VAT) recorded in the ledger, for reconciliation with the tax returns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, nullifzero, sign, when

from grandlivre.functions.amounts import sum_amounts
from grandlivre.functions.dates import format_year_month
from grandlivre.functions.text import starts_with
from grandlivre.operators.lookups import statutory_prefix
from grandlivre.sources.books import Books

# French chart of accounts prefixes for sales, collected VAT, purchases and deductible VAT.
SALES, COLLECTED_TAX = "70", "4457"
PURCHASES = ("20", "21", "60", "61", "62")
DEDUCTIBLE_TAX = "4456"


def aggregate_by_tax_rate(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Sum base and tax by month, side (sales or purchases) and each document's implied rate."""
    prefix, amount = col("prefix"), col("amount")
    is_sale = starts_with(prefix, SALES, COLLECTED_TAX)
    is_tax = starts_with(prefix, COLLECTED_TAX, DEDUCTIBLE_TAX)
    signed_amount = when(is_sale, -amount).otherwise(amount)
    documents = (
        statutory_prefix(lines.dropna(subset="doc_number"), accounts)
        .filter(is_tax | starts_with(prefix, SALES, *PURCHASES))
        .groupBy(
            "doc_number", when(is_sale, "sales").otherwise("purchases").alias("side")
        )
        .agg(
            format_year_month(F.min("posting_date")).alias("month"),
            sum_amounts(when(~is_tax, signed_amount)).alias("base"),
            sum_amounts(when(is_tax, signed_amount)).alias("tax"),
        )
    )
    return documents.groupBy(
        "month", "side", _percent("tax", "base").alias("rate")
    ).agg(
        count("*").alias("documents"),
        sum_amounts("base").alias("base"),
        sum_amounts("tax").alias("tax"),
    )


def _percent(value_col: str, base_col: str) -> Column:
    """Return a percentage to one decimal (HALF_UP). Integer division avoids double rounding."""
    value, base = (
        (F.abs(name) * 100).cast("decimal(30)") for name in (value_col, base_col)
    )
    dividend = value * 2000 + base
    divisor = nullifzero(base) * 2
    tenths = (dividend - dividend % divisor) / divisor
    signed_tenths = when(sign(value_col) == sign(base_col), tenths).otherwise(-tenths)
    return (signed_tenths / 10).cast("decimal(38,1)")


def vat_by_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return taxable bases and VAT for sales and purchases, by month and implied rate."""
    books = Books(spark, data_dir)
    return aggregate_by_tax_rate(books.lines, books.accounts)
