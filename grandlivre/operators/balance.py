"""Check that debits equal credits."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from grandlivre.functions.amounts import debit_minus_credit, sum_amounts

log = logging.getLogger(__name__)


def balance_totals(
    entries: DataFrame, debit: str = "Debit", credit: str = "Credit"
) -> DataFrame:
    """Return one row of exact totals, even for empty input. Credits must be absolute values."""
    totals = entries.agg(
        count("*").alias("lines"),
        sum_amounts(debit).alias("debit"),
        sum_amounts(credit).alias("credit"),
    )
    return with_balance_check(totals)


def with_balance_check(totals: DataFrame) -> DataFrame:
    """Add the ``difference`` between ``debit`` and ``credit``, and a ``balanced`` flag."""
    difference = debit_minus_credit()
    return totals.withColumns({"difference": difference, "balanced": difference == 0})


def warn_if_unbalanced(totals: DataFrame) -> bool:
    """Return whether the result of ``balance_totals`` is balanced, logging a warning if not."""
    (row,) = totals.collect()
    if not row.balanced:
        log.warning(
            "Debits (%s) and credits (%s) differ by %s",
            row.debit,
            row.credit,
            row.difference,
        )
    return row.balanced
