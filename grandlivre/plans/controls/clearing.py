"""Matching of offsetting lines by clearing letter or by amount."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff, lit, when

from grandlivre.functions.amounts import sum_amounts
from grandlivre.operators.graphs import connected_components
from grandlivre.operators.joins import keyed_join, with_group_aggregates
from grandlivre.operators.ordering import running_sums
from grandlivre.sources.books import Books

# A clearing letter is scoped to a single account.
LETTERING_KEY = ["gl_account", "assignment"]


def check_lettering(lines: DataFrame) -> DataFrame:
    """Compute the residual and, if settled, the settlement date per account and clearing letter."""
    is_settled = (F.sum("amount") == 0) & (count("*") > 1)
    return (
        _filter_lettered_lines(lines)
        .groupBy(*LETTERING_KEY)
        .agg(
            count("*").alias("lines"),
            count_distinct("doc_number").alias("documents"),
            sum_amounts("amount").alias("residual"),
            is_settled.alias("settled"),
            when(is_settled, F.max("entry_date")).alias("settled_on"),
        )
    )


def cluster_cleared_documents(posted: DataFrame) -> DataFrame:
    """Cluster documents linked by zero-sum letters, using the lowest document number as the ID."""
    members = (
        _filter_lettered_lines(posted.dropna(subset=["amount", "doc_number"]))
        .groupBy(*LETTERING_KEY, "doc_number")
        .agg(F.sum("amount").alias("amount"))
    )
    settled = (
        members.groupBy(*LETTERING_KEY)
        .agg(F.min("doc_number").alias("first_doc"), F.sum("amount").alias("residual"))
        .filter(col("residual") == 0)
    )

    # Link each document to the first in its group, so only one edge per document is needed.
    edges = keyed_join(members, settled, LETTERING_KEY, "inner").select(
        "doc_number", "first_doc"
    )
    clusters = connected_components(edges).toDF("doc_number", "cluster_id")
    cluster_size = count("*").alias("cluster_size")
    with_sizes = with_group_aggregates(
        clusters, ["cluster_id"], cluster_size, salt_by="doc_number"
    )
    return with_sizes.select("doc_number", "cluster_id", "cluster_size")


def match_offsetting_lines(lines: DataFrame) -> DataFrame:
    """Pair the nth debit with the nth credit per account and absolute amount, in date order."""
    candidates = (
        lines.filter(col("amount") != 0)
        .select(
            "gl_account",
            F.abs("amount").alias("amount"),
            (col("amount") > 0).alias("is_debit"),
            "posting_date",
            "doc_number",
        )
        .dropna()
    )
    numbered = running_sums(
        candidates,
        keys=["gl_account", "amount", "is_debit"],
        order=["posting_date", "doc_number"],
        pair_no=lit(1),
    )

    def max_for_side(is_debit: bool, column: str) -> Column:
        return F.max(when(col("is_debit") == is_debit, col(column)))

    return (
        numbered.groupBy("gl_account", "amount", "pair_no")
        .agg(
            max_for_side(True, "doc_number").alias("debit_doc"),
            max_for_side(False, "doc_number").alias("credit_doc"),
            datediff(
                max_for_side(False, "posting_date"), max_for_side(True, "posting_date")
            ).alias("days"),
        )
        .dropna(subset="days")
    )


def _filter_lettered_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(col("gl_account").isNotNull() & (col("assignment") != ""))


def lettering_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether lines sharing a clearing letter net to zero, and when they were settled."""
    return check_lettering(Books(spark, data_dir).lines)


def clearing_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one cluster ID to invoices and the payments that clear them, including instalments."""
    return cluster_cleared_documents(Books(spark, data_dir).posted)


def offsetting_line_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of offsetting lines on an account, such as accruals and their reversals."""
    return match_offsetting_lines(Books(spark, data_dir).lines)
