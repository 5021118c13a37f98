"""Foreign-currency columns that are left blank in the audit file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_divide

from grandlivre.functions.dates import month_start
from grandlivre.operators.joins import broadcast_if_small, keyed_join
from grandlivre.operators.quantiles import exact_medians
from grandlivre.sources.books import Books
from grandlivre.workspace import materialize


def compare_exchange_rates(lines: DataFrame) -> DataFrame:
    """Return foreign-currency lines with their implied rate and the pair's monthly median rate."""
    rate_keys = ["doc_currency", "local_currency", "month"]
    fx_lines = lines.filter(col("doc_currency") != col("local_currency")).withColumns(
        {
            "month": month_start("posting_date"),
            "rate": try_divide(col("amount_doc").cast("double"), "amount"),
        }
    )
    median_rates = materialize(
        exact_medians(fx_lines.dropna(subset="month"), rate_keys, "rate")
    )
    return keyed_join(fx_lines, broadcast_if_small(median_rates), rate_keys).select(
        "doc_number",
        "gl_account",
        "posting_date",
        "amount",
        col("amount_doc").alias("MontantDevise"),
        col("doc_currency").alias("ldevise"),
        "rate",
        col("median").alias("usual_rate"),
    )


def foreign_currency_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document-currency amounts with implied and median rates, to spot data entry errors."""
    return compare_exchange_rates(Books(spark, data_dir).lines_with_currencies)
