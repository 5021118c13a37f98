"""Debits, credits and exact totals of signed amounts. Positive is debit, negative is credit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, greatest, least, lit, log10

from grandlivre.schemas import AMOUNT, TOTAL


def debit_part(amount: Column) -> Column:
    """Return the amount if it is positive, otherwise 0."""
    return greatest(amount, lit(0).cast(AMOUNT))


def credit_part(amount: Column) -> Column:
    """Return the signed amount if it is negative, otherwise 0."""
    return least(amount, lit(0).cast(AMOUNT))


def magnitude(amount: Column | str) -> Column:
    """Count the digits before the decimal point; 0 for null or an absolute value below 1."""
    return greatest(floor(log10(F.abs(amount))) + 1, lit(0))


def to_total_decimal(amount: Column) -> Column:
    """Cast the amount to the widest decimal type, treating null as 0."""
    return coalesce(amount.cast(TOTAL), lit(0).cast(TOTAL))


def sum_amounts(amount: Column | str) -> Column:
    """Sum amounts exactly to the cent, returning 0 for empty or all-null input."""
    return to_total_decimal(F.sum(amount))


def debit_and_credit_totals(amount: str = "amount") -> list[Column]:
    """Return aggregate expressions for the non-negative ``debit`` and ``credit`` totals."""
    return [
        sum_amounts(debit_part(col(amount))).alias("debit"),
        sum_amounts(-credit_part(col(amount))).alias("credit"),
    ]


def debit_minus_credit() -> Column:
    """Return the net balance of the columns produced by ``debit_and_credit_totals``."""
    return to_total_decimal(col("debit") - col("credit"))
