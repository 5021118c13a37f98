"""Ledger aggregations by prefix of the statutory chart of accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    left,
    lit,
    sequence,
    struct,
    when,
)

from grandlivre.functions.amounts import (
    debit_and_credit_totals,
    debit_minus_credit,
    sum_amounts,
)
from grandlivre.operators.lookups import UNMAPPED_PREFIX, statutory_prefix
from grandlivre.sources.books import Books


def roll_up_classes(
    lines: DataFrame, accounts: DataFrame, max_depth: int = 3
) -> DataFrame:
    """Aggregate by the first 0 to ``max_depth`` prefix digits; each depth covers all lines."""
    account_totals = lines.groupBy("gl_account").agg(
        count("*").alias("lines"), *debit_and_credit_totals()
    )
    prefix, depth = col("prefix"), col("depth")
    is_unmapped = (prefix == UNMAPPED_PREFIX) & (depth > 0)
    return (
        statutory_prefix(account_totals, accounts)
        .withColumn("depth", explode(sequence(lit(0), lit(max_depth))))
        .withColumn(
            "class_code", when(is_unmapped, prefix).otherwise(left(prefix, depth))
        )
        .groupBy("depth", "class_code")
        .agg(
            F.sum("lines").alias("lines"),
            count("gl_account").alias("accounts"),
            sum_amounts("debit").alias("debit"),
            sum_amounts("credit").alias("credit"),
        )
        .withColumn("balance", debit_minus_credit())
    )


def allocate_account_flows(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Allocate each document's net debits pro rata to its net credits, and sum by prefix pair.

    Amounts are netted per prefix first, so the chart size bounds the number of pairs per document.
    """
    net = col("net")
    prefix_net = struct("prefix", net.cast("double").alias("net"))
    documents = (
        statutory_prefix(lines.dropna(subset="doc_number"), accounts)
        .groupBy("doc_number", "prefix")
        .agg(F.sum("amount").alias("net"))
        .groupBy("doc_number")
        .agg(
            collect_list(when(net > 0, prefix_net)).alias("debits"),
            collect_list(when(net < 0, prefix_net)).alias("credits"),
            F.sum(when(net < 0, net)).cast("double").alias("credited"),
        )
    )
    allocated_amount = col("debit.net") * col("credit.net") / col("credited")
    return (
        documents.withColumn("debit", explode("debits"))
        .withColumn("credit", explode("credits"))
        .groupBy(
            col("debit.prefix").alias("debit_prefix"),
            col("credit.prefix").alias("credit_prefix"),
        )
        .agg(count("*").alias("documents"), F.sum(allocated_amount).alias("flow"))
    )


def account_class_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger totals overall, by class, and by two- and three-digit prefix."""
    books = Books(spark, data_dir)
    return roll_up_classes(books.lines, books.accounts)


def account_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flows between statutory prefixes. An unexpected flow suggests a mapping error."""
    books = Books(spark, data_dir)
    return allocate_account_flows(books.lines, books.accounts)
