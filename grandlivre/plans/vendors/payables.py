"""Accounts payable: vendor balances, payment allocation and duplicate bill detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    floor,
    greatest,
    least,
    lit,
    nullif,
    regexp_replace,
    struct,
    unix_date,
    upper,
    when,
)

from grandlivre.functions.amounts import (
    to_total_decimal,
    debit_and_credit_totals,
    sum_amounts,
)
from grandlivre.operators.joins import keyed_join, tiled_join
from grandlivre.operators.lookups import vendor_columns
from grandlivre.operators.ordering import running_maxima, running_sums
from grandlivre.sources.books import Books
from grandlivre.workspace import materialize


def compute_vendor_balances(lines: DataFrame, vendors: DataFrame) -> DataFrame:
    """Return totals and first and last posting dates for each named vendor with ledger lines."""
    totals = (
        lines.dropna(subset="offset_acct")
        .groupBy("offset_acct")
        .agg(
            count("*").alias("lines"),
            count_distinct("doc_number").alias("documents"),
            *debit_and_credit_totals(),
            sum_amounts("amount").alias("balance"),
            F.min("posting_date").alias("first_posting"),
            F.max("posting_date").alias("last_posting"),
        )
    )
    return (
        vendor_columns(totals, vendors)
        .dropna(subset="CompAuxLib")
        .withColumnRenamed("offset_acct", "vendor_no")
        .select("vendor_no", "CompAuxNum", "CompAuxLib", *totals.columns[1:])
    )


def allocate_payments(posted: DataFrame, vendors: DataFrame) -> DataFrame:
    """Allocate each vendor's payments to its bills in FIFO order.

    Running totals map bills and payments to intervals of cumulative amount. Each segment between
    adjacent boundaries overlaps at most one bill and one payment, so no sequential matching is
    needed. Unmatched amounts have a null ``bill_doc`` or ``payment_doc``.
    """
    net = col("net")
    documents = (
        posted.dropna(subset=["amount", "doc_number", "posting_date", "offset_acct"])
        .groupBy(col("offset_acct").alias("vendor_no"), "doc_number")
        .agg(F.sum("amount").alias("net"), F.min("posting_date").alias("day"))
        .filter(net != 0)
        .transform(_filter_known_vendors, vendors)
        .withColumn("is_bill", net > 0)
    )
    intervals = running_sums(
        documents, ["vendor_no", "is_bill"], ["day", "doc_number"], end=F.abs(net)
    )

    point = col("point")
    start = col("end") - F.abs(net)
    starting_doc = when(point == start, struct("end", "doc_number", "day"))
    boundaries = (
        intervals.withColumn("point", explode(array(start, "end")))
        .groupBy("vendor_no", "point")
        .agg(
            F.max(when(col("is_bill"), starting_doc)).alias("new_bill"),
            F.max(when(~col("is_bill"), starting_doc)).alias("new_payment"),
        )
    )
    segments = running_maxima(
        boundaries,
        ["vendor_no"],
        ["point"],
        bill=col("new_bill"),
        payment=col("new_payment"),
    )
    bill, payment = (
        when(col(side).end > point, col(side)) for side in ("bill", "payment")
    )
    return segments.filter(bill.isNotNull() | payment.isNotNull()).select(
        "vendor_no",
        bill.doc_number.alias("bill_doc"),
        payment.doc_number.alias("payment_doc"),
        to_total_decimal(least(bill.end, payment.end) - point).alias("allocated"),
        datediff(payment.day, bill.day).alias("days"),
    )


def find_duplicate_bills(
    lines: DataFrame, vendors: DataFrame, max_days: int
) -> DataFrame:
    """Find bill pairs with the same vendor, reference and amount, at most ``max_days`` apart."""
    bills = materialize(
        lines.dropna(subset=["doc_number", "offset_acct"])
        .groupBy(col("offset_acct").alias("vendor_no"), "doc_number")
        .agg(
            F.min(_normalize_reference(col("reference"))).alias("reference_key"),
            sum_amounts("amount").alias("amount"),
            unix_date(F.min("posting_date")).alias("day"),
        )
        .filter(col("amount") > 0)
        .dropna()
        .transform(_filter_known_vendors, vendors)
    )

    # Bucket by date to bound the self-join: pair each bill only with later bills in the same or
    # the next period, rather than with every bill that shares its join keys.
    join_keys = ["vendor_no", "reference_key", "amount"]
    period = floor(col("day") / (max_days + 1))
    bill = struct("day", "doc_number")
    left_bills = bills.select(
        *join_keys,
        explode(array(period, period + 1)).alias("period"),
        bill.alias("first"),
    )
    right_bills = bills.select(*join_keys, period.alias("period"), bill.alias("second"))
    first, second = col("first"), col("second")
    return (
        tiled_join(left_bills, right_bills, [*join_keys, "period"])
        .filter((first < second) & (second.day - first.day <= max_days))
        .select(
            "vendor_no",
            least(first.doc_number, second.doc_number).alias("doc_a"),
            greatest(first.doc_number, second.doc_number).alias("doc_b"),
            "reference_key",
            "amount",
            (second.day - first.day).alias("days_apart"),
        )
    )


def _filter_known_vendors(rows: DataFrame, vendors: DataFrame) -> DataFrame:
    return keyed_join(rows, vendors, "vendor_no", "semi")


def _normalize_reference(reference: Column) -> Column:
    return nullif(upper(regexp_replace(reference, "[^A-Za-z0-9]+", "")), lit(""))


def vendor_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subledger balance for each vendor."""
    books = Books(spark, data_dir)
    return compute_vendor_balances(books.lines, books.vendors)


def vendor_payment_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match payments to bills, the reconciliation (lettrage) that the audit file leaves blank."""
    books = Books(spark, data_dir)
    return allocate_payments(books.posted, books.vendors)


def duplicate_vendor_invoices(
    spark: SparkSession, data_dir: str, max_days: int = 30
) -> DataFrame:
    """Find likely duplicate vendor bills entered under different document numbers."""
    books = Books(spark, data_dir)
    return find_duplicate_bills(books.lines, books.vendors, max_days)
