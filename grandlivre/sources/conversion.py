"""Shared reader utilities for required-column validation and type conversion."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    left,
    length,
    lit,
    raise_error,
    split,
    when,
)

from grandlivre.functions.dates import parse_entry_date
from grandlivre.schemas import AMOUNT, DATE, POSITION, TEXT, Field, Table

# Maximum rows per file in a derived position; also the size of one task's row ID range.
MAX_FILE_ROWS = 1 << 33


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    required: Iterable[str], present: Collection[str], location: str
) -> None:
    """Raise ``MissingColumnsError`` listing the missing required columns, if there are any."""
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingColumnsError(f"{location} lacks the required columns {missing}")


def require_headings(table: Table, present: Collection[str], location: str) -> None:
    """Validate an export's required headers. The position is optional because it can be derived."""
    required = [
        field.heading for field in table.fields if field.required and field != POSITION
    ]
    require_columns(required, present, location)


def position_in_files(files: list[str], file_path: Column, row_index: Column) -> Column:
    """Return a global row position, ordered by index in ``files`` and then by row in each file."""
    file_index = array_position(split(lit("\n".join(files)), "\n"), file_path) - 1
    return (file_index * MAX_FILE_ROWS + row_index).alias(POSITION.name)


def try_convert(cell: Column, field: Field) -> Column:
    """Cast a string column to the field's type, returning null for invalid values.

    Dates are yyyy-MM-dd or ddMMyyyy. Integers may have the trailing '.0' that spreadsheets add.
    Amounts may contain floating-point noise, but not fractional cents.
    """
    if field.type == TEXT:
        return cell
    if field.type == AMOUNT:
        rounded_amount = cell.try_cast(AMOUNT)
        return when(rounded_amount == cell.try_cast("decimal(19,3)"), rounded_amount)
    if field.type == DATE:
        is_iso = cell.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}")
        return when(is_iso, cell.try_cast(DATE)).otherwise(parse_entry_date(cell))
    integer_text = when(cell.endswith(".0"), left(cell, length(cell) - 2)).otherwise(
        cell
    )
    return integer_text.try_cast(field.type)


def convert(cell: Column, field: Field) -> Column:
    """Cast like ``try_convert``, but fail the job if a non-empty value cannot be converted."""
    error_message = concat(
        lit(f"Column '{field.heading}' holds an invalid value: "), cell
    )
    raise_if_nonempty = when(cell != "", raise_error(error_message))
    return coalesce(try_convert(cell, field), raise_if_nonempty).alias(field.name)
