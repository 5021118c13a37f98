"""Audit sampling: top-N entries, monetary unit sampling and amount thresholds."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    desc,
    lit,
    percentile_approx,
    posexplode,
    row_number,
    when,
)

from grandlivre.functions.amounts import to_total_decimal, sum_amounts
from grandlivre.operators.joins import keyed_join
from grandlivre.operators.ordering import running_sums
from grandlivre.schemas import AMOUNT
from grandlivre.sources.books import Books

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Above this threshold, a double may lose cent precision.
_BEYOND_DOUBLE_PRECISION = 10**13


def rank_entries(lines: DataFrame, top: int) -> DataFrame:
    """Return each account's ``top`` documents by turnover, with their share of its turnover."""
    nonzero_lines = lines.dropna(subset=["gl_account", "doc_number"]).filter(
        col("amount") != 0
    )
    turnover = sum_amounts(F.abs("amount"))
    entries = nonzero_lines.groupBy("gl_account", "doc_number").agg(
        turnover.alias("turnover"), sum_amounts("amount").alias("net")
    )

    # Spark also applies the limit before the shuffle: a task emits at most `top` rows per account.
    window = Window.partitionBy("gl_account").orderBy(desc("turnover"), "doc_number")
    top_docs = entries.withColumn("place", row_number().over(window)).filter(
        col("place") <= top
    )
    account_totals = nonzero_lines.groupBy("gl_account").agg(
        turnover.cast("double").alias("whole")
    )
    share = (col("turnover") / col("whole")).alias("share")
    return top_docs.join(account_totals, "gl_account").select(
        "gl_account", "place", "doc_number", "turnover", "net", share
    )


def sample_monetary_units(
    lines: DataFrame, interval: Decimal, start: Decimal
) -> DataFrame:
    """Sample the documents at cumulative debit ``start`` and at every ``interval`` after it."""
    if not 0 < start <= interval:
        raise ValueError("The first sampling point must lie within the first interval")

    def count_sampling_points(cumulative_amount: Column) -> Column:
        return call_function(
            "div", cumulative_amount + lit(interval - start), lit(interval)
        )

    debits = (
        lines.filter(col("doc_number").isNotNull() & (col("amount") > 0))
        .groupBy("doc_number")
        .agg(sum_amounts("amount").alias("debit"))
    )
    debit = col("debit")
    running_total = col("so_far")
    hits = count_sampling_points(running_total) - count_sampling_points(
        running_total - debit
    )
    return (
        running_sums(debits, [], ["doc_number"], so_far=debit)
        .select(
            "doc_number",
            debit,
            to_total_decimal(running_total).alias("cumulative_debit"),
            hits.alias("hits"),
        )
        .filter(col("hits") > 0)
    )


def estimate_quantiles(lines: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate ``QUANTILES`` of absolute amounts per account, with rank error <= 1 / ``accuracy``."""
    abs_amounts = lines.select("gl_account", F.abs("amount").alias("size"))
    double_amount = col("size").cast("double")
    sketches = abs_amounts.groupBy("gl_account").agg(
        count("*").alias("lines"),
        F.max("size").alias("largest"),
        percentile_approx(double_amount, list(QUANTILES.values()), accuracy).alias(
            "estimates"
        ),
    )

    # The sketch stores doubles, so look up exact values for the rare amounts that lose precision.
    limit = _BEYOND_DOUBLE_PRECISION
    large_amounts = (
        lines.filter(~col("amount").between(-limit, limit))
        .select("gl_account", F.abs("amount").alias("size"))
        .groupBy("gl_account", double_amount.alias("estimate"))
        .agg(F.min("size").alias("exact"))
    )
    estimates = sketches.select("*", posexplode("estimates").alias("place", "estimate"))
    quantile_value = coalesce("exact", col("estimate").try_cast(AMOUNT))
    quantiles = [
        F.max(when(col("place") == index, quantile_value)).alias(name)
        for index, name in enumerate(QUANTILES)
    ]
    return (
        keyed_join(estimates, large_amounts, ["gl_account", "estimate"])
        .groupBy("gl_account", "lines")
        .agg(*quantiles, F.max("largest").alias("largest"))
    )


def largest_entries(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the largest entries of each account, for inspection."""
    return rank_entries(Books(spark, data_dir).lines, top)


def monetary_unit_sample(
    spark: SparkSession,
    data_dir: str,
    interval: Decimal = Decimal("100000.00"),
    start: Decimal = Decimal("50000.00"),
) -> DataFrame:
    """Return a deterministic audit sample of documents, weighted by debit amount."""
    return sample_monetary_units(Books(spark, data_dir).lines, interval, start)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of absolute amounts per account, as inspection thresholds."""
    return estimate_quantiles(Books(spark, data_dir).lines)
