"""Previews of the steps that filter ledger lines and populate their columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from grandlivre.operators import entries, labels, layout, lookups
from grandlivre.sources.books import Books


def dedupe_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated vendor mapping used by the job, keeping the last row per vendor."""
    return Books(spark, data_dir).vendors


def anti_parked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parked lines whose document was never posted."""
    books = Books(spark, data_dir)
    return entries.filter_unposted_parked(books.parked, books.posted)


def union_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the posted and parked exports, including superseded parked lines."""
    books = Books(spark, data_dir)
    return entries.union_entries(books.posted, books.parked)


def union_carry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the opening entries and the untranslated ledger, with credits as absolute values."""
    books = Books(spark, data_dir)
    ledger = layout.abs_credit(layout.transform(books.lines, books.maps))
    return layout.union_carry(
        layout.carry(books.opening_balances, books.accounts), ledger
    )


def drop_null_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posted lines with a non-null amount."""
    return entries.drop_null_amount(Books(spark, data_dir).posted)


def map_gl_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit columns that are copied from the ledger or left blank."""
    lines = Books(spark, data_dir).lines
    return layout.blank_columns(layout.map_gl_columns(lines)).drop(*lines.columns)


def lettering_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's clearing letter and date, as populated by the legacy profile."""
    lines = layout.lettering_columns(Books(spark, data_dir).lines)
    return lines.select("doc_number", "entry_date", "EcritureLet", "DateLet")


def debit_credit_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each line's amount into debit and credit columns, leaving credits negative."""
    lines = layout.debit_credit_split(Books(spark, data_dir).lines)
    return lines.select("doc_number", "amount", "Debit", "Credit")


def abs_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's debit and absolute credit, as shown in the audit file."""
    return layout.abs_credit(debit_credit_split(spark, data_dir))


def lookup_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each line's vendor name, returning null for unmapped vendors."""
    books = Books(spark, data_dir)
    lines = books.lines.select("doc_number", "offset_acct")
    return lookups.lookup_map(lines, "offset_acct", books.vendors, "vendor_name")


def lookup_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each line's journal code to its name, leaving unmapped codes unchanged."""
    books = Books(spark, data_dir)
    lines = books.lines.select(
        "doc_number", "doc_type", col("doc_type").alias("journal_name")
    )
    return lookups.lookup_replace(lines, "journal_name", books.codes)


def account_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's statutory account number."""
    books = Books(spark, data_dir)
    lines = lookups.account_columns(books.lines, books.accounts)
    return lines.select("doc_number", "gl_account", "CompteNum")


def account_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's French account name, falling back to its account number."""
    books = Books(spark, data_dir)
    lines = lookups.account_columns(books.lines, books.accounts)
    return lines.select("doc_number", "gl_account", "CompteLib")


def vendor_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's auxiliary account number and name."""
    books = Books(spark, data_dir)
    return lookups.vendor_columns(
        books.lines.select("doc_number", "offset_acct"), books.vendors
    )


def journal_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's journal label after applying the header and code mappings."""
    books = Books(spark, data_dir)
    lines = books.lines.select("doc_number", "doc_type", "header_text")
    return lookups.journal_label(lines, books.headers, books.codes)


def journal_label_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace numeric journal labels with the journal name."""
    books = Books(spark, data_dir)
    lines = labels.journal_label_numeric(_apply_audit_layout(books), books.codes)
    return lines.select("doc_number", "doc_type", "header_text", "JournalLib")


def entry_label_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's entry label: its text, or else its journal plus vendor or number."""
    return _apply_audit_layout(Books(spark, data_dir)).select(
        "doc_number", "text", "EcritureLib"
    )


def entry_label_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace numeric entry labels with the journal and document number."""
    lines = labels.entry_label_numeric(_apply_audit_layout(Books(spark, data_dir)))
    return lines.select("doc_number", "text", "EcritureLib")


def entry_label_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand procurement and depreciation codes in each line's entry label."""
    lines = labels.entry_label_prefix(_apply_audit_layout(Books(spark, data_dir)))
    return lines.select("doc_number", "text", "EcritureLib")


def piece_ref_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's voucher reference, derived from its journal and date if missing."""
    lines = labels.piece_ref_fallback(_apply_audit_layout(Books(spark, data_dir)))
    return lines.select("doc_number", "reference", "PieceRef")


def _apply_audit_layout(books: Books) -> DataFrame:
    return layout.transform(books.lines, books.maps)
