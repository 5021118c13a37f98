"""Streaming jobs that maintain totals and alerts. Each micro-batch writes only changed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, when

from grandlivre.functions.amounts import debit_and_credit_totals, sum_amounts
from grandlivre.operators.balance import (
    balance_totals,
    warn_if_unbalanced,
    with_balance_check,
)
from grandlivre.operators.entries import drop_null_amount, union_entries
from grandlivre.streaming.jobs import StreamJob, upsert_to_table


def monitor_balance(posted_df: DataFrame, folder: str) -> StreamJob:
    """Maintain totals by entry date and journal; warn if a batch leaves the ledger unbalanced."""
    key_cols = ["entry_date", "doc_type"]
    totals_df = (
        drop_null_amount(posted_df)
        .groupBy(*key_cols)
        .agg(count("*").alias("lines"), *debit_and_credit_totals())
    )

    def check_balance(table_df: DataFrame) -> None:
        warn_if_unbalanced(balance_totals(table_df, "debit", "credit"))

    return upsert_to_table(
        with_balance_check(totals_df), folder, key_cols, after_batch=check_balance
    )


def watch_unbalanced_documents(posted_df: DataFrame, folder: str) -> StreamJob:
    """Maintain a table of unbalanced documents, deleting each once later lines balance it."""
    documents_df = (
        posted_df.dropna(subset=["doc_number", "amount"])
        .groupBy("doc_number")
        .agg(
            count("*").alias("lines"),
            sum_amounts("amount").alias("difference"),
            F.max("entry_date").alias("last_entry"),
        )
    )
    return upsert_to_table(
        documents_df, folder, ["doc_number"], withdrawn=col("difference") == 0
    )


def watch_parked_documents(
    posted_df: DataFrame, parked_df: DataFrame, folder: str
) -> StreamJob:
    """Track each parked document's status, whether its parked or posted lines arrive first.

    Aggregating the union of both streams keeps only four values per document in state, whereas a
    stream-stream join would buffer the lines themselves.
    """
    is_posted = col("source") == "posted"
    first_posted_date = F.min(when(is_posted, col("entry_date")))
    first_parked_date = F.min(when(~is_posted, col("entry_date")))
    documents_df = (
        union_entries(posted_df, parked_df)
        .groupBy("doc_number")
        .agg(
            when(count_if(is_posted) > 0, "posted").otherwise("open").alias("status"),
            count_if(~is_posted).alias("parked_lines"),
            count_if(is_posted).alias("posted_lines"),
            datediff(first_posted_date, first_parked_date).alias("days_to_post"),
        )
    )
    return upsert_to_table(
        documents_df.filter(col("parked_lines") > 0), folder, ["doc_number"]
    )


def watch_unmapped_accounts(
    posted_df: DataFrame, accounts_df: DataFrame, folder: str
) -> StreamJob:
    """Alert on accounts that receive postings but have no statutory prefix."""
    reason = when(count("account") == 0, "absent").otherwise("no_prefix")
    unmapped_df = (
        posted_df.dropna(subset=["gl_account", "amount"])
        .join(accounts_df, col("gl_account") == col("account"), "left")
        .filter(col("fr_map").isNull())
        .groupBy("gl_account")
        .agg(
            reason.alias("reason"),
            count("*").alias("lines"),
            sum_amounts(F.abs("amount")).alias("turnover"),
            F.min("entry_date").alias("first_entry"),
            F.max("entry_date").alias("last_entry"),
        )
    )
    return upsert_to_table(unmapped_df, folder, ["gl_account"])
