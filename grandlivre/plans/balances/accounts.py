"""Account-level balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from grandlivre.functions.amounts import (
    to_total_decimal,
    debit_and_credit_totals,
    debit_minus_credit,
    sum_amounts,
)
from grandlivre.functions.dates import format_year_month, month_start
from grandlivre.operators.lookups import account_columns
from grandlivre.operators.ordering import running_sums
from grandlivre.sources.books import Books


def compute_account_balances(
    lines: DataFrame, opening: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Compute opening balance, movements and closing balance for each account with any of them."""
    totals = (
        _with_opening_rows(lines.select("gl_account", "amount"), opening)
        .groupBy("gl_account")
        .agg(sum_amounts("balance").alias("opening"), *debit_and_credit_totals())
    )
    closing = to_total_decimal(col("opening") + debit_minus_credit()).alias("closing")
    return account_columns(totals, accounts).select(
        "gl_account", "CompteNum", "CompteLib", "opening", "debit", "credit", closing
    )


def compute_running_balances(lines: DataFrame, opening: DataFrame) -> DataFrame:
    """Compute each account's line numbers and running balance, by date, document and amount."""
    sort_columns = ["posting_date", "doc_number", "amount"]
    opening_totals = opening.groupBy("gl_account").agg(
        F.sum("balance").alias("balance")
    )
    combined = _with_opening_rows(
        lines.select("gl_account", *sort_columns), opening_totals
    )
    is_line = col("amount").isNotNull()
    running_totals = running_sums(
        combined.dropna(subset="gl_account").withColumn("is_line", is_line),
        keys=["gl_account"],
        order=["is_line", *[asc_nulls_last(name) for name in sort_columns]],
        line_no=is_line.cast("long"),
        running=coalesce("amount", "balance"),
    )
    return running_totals.filter("is_line").select(
        "gl_account",
        "line_no",
        *sort_columns,
        to_total_decimal(col("running")).alias("balance"),
    )


def compute_monthly_balances(
    lines: DataFrame, opening: DataFrame, first_month: str, last_month: str
) -> DataFrame:
    """Compute movement and closing balance per account for each month (yyyy-MM) of a period."""
    start, end = (
        lit(f"{month}-01").cast("date") for month in (first_month, last_month)
    )
    dated_lines = lines.dropna(subset="posting_date").select(
        "gl_account", month_start("posting_date").alias("month"), "amount"
    )

    # Bucket opening balances and pre-period lines as null, and post-period lines as one month.
    month = col("month")
    bucket = when(month >= start, least(month, add_months(end, 1)))
    monthly_totals = (
        _with_opening_rows(dated_lines, opening)
        .dropna(subset="gl_account")
        .groupBy("gl_account", bucket.alias("month"))
        .agg(
            count("*").alias("lines"),
            F.sum(coalesce("amount", "balance")).alias("movement"),
        )
    )
    map_entry = when(month.isNotNull(), struct("month", struct("lines", "movement")))
    month_spine = (
        monthly_totals.groupBy("gl_account")
        .agg(
            sum_amounts(when(month.isNull(), col("movement"))).alias("before"),
            map_from_entries(collect_list(map_entry)).alias("active"),
        )
        .withColumn("month", explode(sequence(start, end, expr("INTERVAL 1 MONTH"))))
        .select(
            "gl_account",
            "before",
            "month",
            try_element_at("active", month).alias("own"),
        )
    )
    running_total = F.sum("own.movement").over(
        Window.partitionBy("gl_account").orderBy("month")
    )
    return month_spine.withColumn(
        "closing", to_total_decimal(col("before") + to_total_decimal(running_total))
    ).select(
        "gl_account",
        format_year_month("month").alias("month"),
        coalesce("own.lines", lit(0)).alias("lines"),
        to_total_decimal(col("own.movement")).alias("movement"),
        "closing",
    )


def _with_opening_rows(lines: DataFrame, opening: DataFrame) -> DataFrame:
    return lines.unionByName(opening.dropna(subset="balance"), allowMissingColumns=True)


def trial_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trial balance with statutory account numbers and names."""
    books = Books(spark, data_dir)
    return compute_account_balances(books.lines, books.opening_balances, books.accounts)


def account_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the general ledger by account, with the running balance after each line."""
    books = Books(spark, data_dir)
    return compute_running_balances(books.lines, books.opening_balances)


def account_month_balances(
    spark: SparkSession,
    data_dir: str,
    first_month: str = "2018-10",
    last_month: str = "2019-12",
) -> DataFrame:
    """Return month-end account balances for the period, including months with no activity."""
    books = Books(spark, data_dir)
    return compute_monthly_balances(
        books.lines, books.opening_balances, first_month, last_month
    )
