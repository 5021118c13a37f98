"""Date parsing, formatting and financial-year helpers for ledger exports and the audit file."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_format,
    lit,
    make_date,
    month,
    to_date,
    trunc,
    try_to_date,
    when,
)

AUDIT_DATE_FORMAT = "yyyyMMdd"
EXPORT_DATE_FORMAT = "ddMMyyyy"
FISCAL_YEAR_START_MONTH = 10


def format_date(date_col: Column) -> Column:
    """Format a date in the audit file format (yyyyMMdd)."""
    return date_format(date_col, AUDIT_DATE_FORMAT)


def parse_audit_date(text: Column) -> Column:
    """Parse an audit file date; the inverse of ``format_date``."""
    return to_date(text, AUDIT_DATE_FORMAT)


def parse_entry_date(text: Column) -> Column:
    """Parse a ddMMyyyy export date, returning null if it is invalid or before 1900."""
    is_well_formed = text.rlike(r"\A[0-9]{4}(19|[2-9][0-9])[0-9]{2}\z")
    return when(is_well_formed, try_to_date(text, EXPORT_DATE_FORMAT))


def date_literal(text: str) -> Column:
    """Create a date literal from a yyyy-MM-dd string, or null if it is invalid."""
    return lit(text).try_cast("date")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to its month, which is a cheaper grouping key than a formatted string."""
    return trunc(date_col, "month")


def format_year_month(date_col: Column | str) -> Column:
    """Format a date as yyyy-MM."""
    return date_format(date_col, "yyyy-MM")


def parse_financial_year(text: str) -> int:
    """Parse a four-digit year string, raising ``ValueError`` for any other input."""
    if not isinstance(text, str) or not re.fullmatch("[0-9]{4}", text):
        raise ValueError(
            f"The financial year must be four digits, such as '2019', not {text!r}"
        )
    return int(text)


def in_fiscal_window(date_col: Column, year: str) -> Column:
    """Check whether a date is in ``year``, or in October to December of ``year - 1`` or later.

    The lower bound is a simple comparison so that it can be pushed down to the file scan.
    """
    year_num = parse_financial_year(year)
    start_date = make_date(lit(year_num - 1), lit(FISCAL_YEAR_START_MONTH), lit(1))
    return (date_col >= start_date) & (
        (F.year(date_col) == year_num) | (month(date_col) >= FISCAL_YEAR_START_MONTH)
    )
