"""Map ledger lines and opening balances to the audit schema, without translating labels.

Operators add audit columns alongside the source columns, which later steps may still need.
``final_columns`` drops the source columns, so Spark can prune the unused ones from the scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, when

from grandlivre.functions.amounts import credit_part, debit_part
from grandlivre.functions.dates import date_literal, format_date
from grandlivre.functions.text import (
    collapse_blanks,
    concat_null_as_empty,
    strip_leading_digits,
)
from grandlivre.operators.entries import drop_null_amount
from grandlivre.operators.lookups import (
    UNMAPPED_PREFIX,
    Maps,
    account_columns,
    journal_label,
    vendor_columns,
)
from grandlivre.schemas import AUDIT_COLUMNS, AUDIT_DATES

UNUSED_COLUMNS = ("EcritureLet", "DateLet", "MontantDevise", "ldevise")


@dataclass(frozen=True)
class OpeningEntry:
    """Journal entry used to carry balances forward. Defaults match previous filings."""

    date: str = "2018-10-28"
    number: str = "AN000001"
    journal_code: str = "AN"
    journal_name: str = "A NOVEAU"


def map_gl_columns(lines: DataFrame) -> DataFrame:
    """Add the audit columns that are initialized directly from a ledger column."""
    return lines.withColumns(
        {
            "JournalCode": col("doc_type"),
            "EcritureNum": col("doc_number").cast("string"),
            "EcritureDate": col("posting_date"),
            "PieceRef": col("reference"),
            "PieceDate": col("document_date"),
            "EcritureLib": col("text"),
            "ValidDate": col("entry_date"),
        }
    )


def blank_columns(
    rows: DataFrame, columns: Sequence[str] = UNUSED_COLUMNS
) -> DataFrame:
    """Set columns to the empty string, which the audit file distinguishes from null."""
    return rows.withColumns({name: lit("") for name in columns})


def lettering_columns(lines: DataFrame) -> DataFrame:
    """Set the lettering code from ``assignment`` and the lettering date from ``entry_date``."""
    code = col("assignment")
    lettering_date = when(code.isNull(), "").otherwise(format_date(col("entry_date")))
    return lines.withColumns({"EcritureLet": code, "DateLet": lettering_date})


def debit_credit_split(lines: DataFrame) -> DataFrame:
    """Split ``amount`` into ``Debit`` and ``Credit``. Credits keep their sign.

    A side that the amount does not populate uses ``own_debit`` or ``own_credit``, if present.
    """
    amount = col("amount")
    debit = debit_part(amount)
    credit = credit_part(amount)
    if "own_debit" in lines.columns:
        debit = coalesce(when(amount <= 0, col("own_debit")), debit)
        credit = coalesce(when(amount >= 0, col("own_credit")), credit)
    return lines.withColumns({"Debit": debit, "Credit": credit})


def abs_credit(entries: DataFrame) -> DataFrame:
    """Replace ``Credit`` with its absolute value."""
    return entries.withColumn("Credit", F.abs("Credit"))


def entry_label_fallback(entries: DataFrame) -> DataFrame:
    """Fill null entry labels with the journal label plus the vendor name, else document number."""
    suffix = coalesce(concat(lit(" de "), "CompAuxLib"), "EcritureNum")
    fallback_label = concat_null_as_empty(col("JournalLib"), suffix)
    return entries.withColumn("EcritureLib", coalesce("EcritureLib", fallback_label))


def final_columns(
    entries: DataFrame, columns: Sequence[str] = tuple(AUDIT_COLUMNS)
) -> DataFrame:
    """Select only the audit columns, in their statutory order."""
    return entries.select(*columns)


def transform(lines: DataFrame, maps: Maps) -> DataFrame:
    """Populate all audit columns for ledger lines, leaving the labels untranslated."""
    return fill_columns(vendor_columns(lines, maps.vendors), maps)


def fill_columns(lines: DataFrame, maps: Maps) -> DataFrame:
    """Populate the remaining audit columns for lines that already have their vendor columns."""
    return (
        map_gl_columns(lines)
        .withColumn("EcritureLib", collapse_blanks(col("EcritureLib")))
        .transform(_derive_columns, maps)
        .transform(blank_columns)
    )


def fill_legacy_columns(lines: DataFrame, maps: Maps) -> DataFrame:
    """Like ``fill_columns``, but add lettering, keep whitespace and strip leading label digits."""
    return (
        map_gl_columns(lines)
        .transform(_derive_columns, maps)
        .withColumn("EcritureLib", strip_leading_digits(col("EcritureLib")))
        .transform(lettering_columns)
        .transform(blank_columns, ("MontantDevise", "Idevise"))
    )


def _derive_columns(entries: DataFrame, maps: Maps) -> DataFrame:
    return (
        account_columns(entries, maps.accounts, maps.unmapped_prefix)
        .transform(journal_label, maps.headers, maps.codes)
        .transform(entry_label_fallback)
        .transform(debit_credit_split)
    )


def carry_columns(
    balances: DataFrame, entry: OpeningEntry = OpeningEntry()
) -> DataFrame:
    """Rename ``balance`` to ``amount`` and add the constant columns of the opening entry."""
    constants = {
        "JournalCode": lit(entry.journal_code),
        "JournalLib": lit(entry.journal_name),
        "EcritureNum": lit(entry.number),
        **dict.fromkeys(AUDIT_DATES, date_literal(entry.date)),
    }
    empty_columns = (
        "CompAuxNum",
        "CompAuxLib",
        "PieceRef",
        "EcritureLib",
        *UNUSED_COLUMNS,
    )
    lines = balances.withColumnRenamed("balance", "amount")
    return blank_columns(lines.withColumns(constants), empty_columns)


def carry(
    balances: DataFrame,
    accounts: DataFrame,
    entry: OpeningEntry = OpeningEntry(),
    unmapped_prefix: str | None = UNMAPPED_PREFIX,
) -> DataFrame:
    """Build one carry-forward entry per balance in the audit schema. Credits keep their sign."""
    return (
        carry_columns(balances, entry)
        .transform(drop_null_amount)
        .transform(debit_credit_split)
        .transform(account_columns, accounts, unmapped_prefix)
        .transform(final_columns)
    )


def union_carry(carry_forward: DataFrame, entries: DataFrame) -> DataFrame:
    """Prepend carry-forward entries, with absolute credit values, to the finalized entries."""
    return final_columns(abs_credit(carry_forward)).unionByName(final_columns(entries))
