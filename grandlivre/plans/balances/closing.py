"""Year-end closing balances, the input to the next year's carry-forward file."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from grandlivre.functions.amounts import sum_amounts
from grandlivre.functions.dates import parse_financial_year, in_fiscal_window
from grandlivre.functions.text import starts_with
from grandlivre.operators.lookups import statutory_prefix
from grandlivre.sources.books import Books

log = logging.getLogger(__name__)

# In the French chart, classes 6 and 7 hold expenses and income. Their balance is transferred to an
# account with prefix 12 for the year being closed, and to one with prefix 11 for prior years.
RESULT_CLASSES = ("6", "7")
RESULT_PREFIX, RETAINED_PREFIX = "12", "11"


def compute_closing_balances(
    lines: DataFrame,
    opening: DataFrame,
    accounts: DataFrame,
    year: str,
    result_account: int | None = None,
    retained_account: int | None = None,
) -> DataFrame:
    """Compute the non-zero balances at the end of a financial year, each with its ``nature``.

    Current-year expenses and income are transferred to ``result_account``, and prior-year ones to
    ``retained_account``. Both are company accounts that must map to the corresponding prefix, and
    default to the lowest matching account. If none matches, a warning is logged and the row has a
    null account. Undated lines are excluded. Unmapped accounts keep their balance to stay visible.
    """
    date = col("posting_date")
    year_end = lit(f"{parse_financial_year(year)}-12-31").cast("date")
    balances = (
        lines.filter(date <= year_end)
        .select("gl_account", "amount", in_fiscal_window(date, year).alias("in_year"))
        .union(opening.select("gl_account", "balance", lit(False)))
        .groupBy("gl_account", "in_year")
        .agg(sum_amounts("amount").alias("balance"))
    )

    def build_target(account: Column, nature: str) -> Column:
        return struct(account.alias("gl_account"), lit(nature).alias("nature"))

    result = build_target(
        _resolve_account(accounts, RESULT_PREFIX, result_account), "result of the year"
    )
    retained = build_target(
        _resolve_account(accounts, RETAINED_PREFIX, retained_account), "earlier results"
    )
    target = when(
        starts_with(col("prefix"), *RESULT_CLASSES),
        when(col("in_year"), result).otherwise(retained),
    ).otherwise(build_target(col("gl_account"), "balance sheet"))
    return (
        statutory_prefix(balances, accounts)
        .groupBy(target.alias("target"))
        .agg(sum_amounts("balance").alias("balance"))
        .filter(col("balance") != 0)
        .select("target.gl_account", "balance", "target.nature")
    )


def _resolve_account(accounts: DataFrame, prefix: str, override: int | None) -> Column:
    candidates = accounts.filter(col("fr_map").cast("string").startswith(prefix))
    if override is not None:
        candidates = candidates.filter(col("account") == int(override))
    (account,) = candidates.agg(F.min("account")).first()
    if account is None and override is not None:
        raise ValueError(f"Account {override} is not mapped to a prefix in {prefix}")
    if account is None:
        log.warning(
            "No account is mapped to a prefix in %s; add one to carry results to",
            prefix,
        )
    return lit(account).cast("long")


def next_opening_balances(
    spark: SparkSession,
    data_dir: str,
    year: str = "2019",
    result_account: int | None = None,
    retained_account: int | None = None,
) -> DataFrame:
    """Return next year's opening balances: balance sheet, net result and retained earnings."""
    books = Books(spark, data_dir)
    return compute_closing_balances(
        books.lines,
        books.opening_balances,
        books.accounts,
        year,
        result_account,
        retained_account,
    )
