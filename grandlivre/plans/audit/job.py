"""Jobs that write the audit file."""

from __future__ import annotations

from contextlib import nullcontext
from dataclasses import astuple, dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from grandlivre.functions.dates import parse_financial_year
from grandlivre.operators.balance import balance_totals, warn_if_unbalanced
from grandlivre.operators.entries import fiscal_window
from grandlivre.operators.evaluation import cached
from grandlivre.operators.layout import OpeningEntry, carry, union_carry
from grandlivre.operators.lookups import UNMAPPED_PREFIX
from grandlivre.operators.profiles import CURRENT, LEGACY
from grandlivre.rulebook import RuleBook
from grandlivre.sinks.audit_table import write_ledger
from grandlivre.sinks.audit_text import read_records, write_pipe_text
from grandlivre.sources.books import Books
from grandlivre.workspace import output_folder

DEFAULT_YEAR = "2019"


@dataclass(frozen=True)
class AuditOutputs:
    """Output paths for the audit job. Only ``table`` is required."""

    table: str
    text: str | None = None
    carry_forward: str | None = None

    def __post_init__(self) -> None:
        paths = [path.rstrip("/") for path in astuple(self) if path]
        if len(set(paths)) < len(paths):
            raise ValueError(
                "Each output needs a folder of its own, or it replaces the others"
            )

    @classmethod
    def in_folder(cls, path: str) -> AuditOutputs:
        """Return the default table, text export and carry-forward paths under ``path``."""
        return cls(f"{path}/audit_table", f"{path}/audit_text", f"{path}/carry_forward")


def run_audit_job(
    books: Books,
    year: str,
    outputs: AuditOutputs,
    *,
    rules: RuleBook | None = None,
    apply_fiscal_window: bool = False,
    include_carryforward: bool = False,
    opening_entry: OpeningEntry = OpeningEntry(),
    unmapped_prefix: str | None = UNMAPPED_PREFIX,
) -> DataFrame:
    """Write the audit file in document order, warn if it does not balance, and return it.

    By default, the file covers the whole ledger, uses the translation rules in ``books``, and
    opening balances go only to a separate file. All inputs are validated before any write.
    """
    parse_financial_year(year)
    lines = books.lines_with_sides
    maps = replace(books.maps, unmapped_prefix=unmapped_prefix)
    if apply_fiscal_window:
        lines = fiscal_window(lines, year)
    entries = CURRENT.sorted_entries(lines, maps, rules or books.rules(CURRENT.name))
    if outputs.carry_forward or include_carryforward:
        carry_forward = carry(
            books.opening_balances, books.accounts, opening_entry, unmapped_prefix
        )
        if outputs.carry_forward:
            write_ledger(carry_forward, outputs.carry_forward)
        if include_carryforward:
            entries = union_carry(carry_forward, entries)
    return _publish_outputs(entries, outputs)


def run_legacy_job(
    books: Books, table_path: str, *, rules: RuleBook | None = None
) -> DataFrame:
    """Write the audit file with the legacy profile, warn if it does not balance, and return it."""
    rules = rules or books.rules(LEGACY.name)
    entries = LEGACY.sorted_entries(books.lines_with_sides, books.maps, rules)
    return _publish_outputs(entries, AuditOutputs(table_path))


def _publish_outputs(entries: DataFrame, outputs: AuditOutputs) -> DataFrame:
    # Cache the sorted result for both outputs: reading the table back would lose the sort order.
    with cached(entries) if outputs.text else nullcontext():
        written = write_ledger(entries, outputs.table)
        if outputs.text:
            write_pipe_text(entries, outputs.text)
    warn_if_unbalanced(balance_totals(written))
    return written


def audit_file(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: str = DEFAULT_YEAR,
) -> DataFrame:
    """Write the translated and cleaned audit file, its text export and the carry-forward file."""
    outputs = AuditOutputs.in_folder(output_folder(spark, "audit_file", output_dir))
    return run_audit_job(Books(spark, data_dir), year, outputs)


def audit_file_fiscal_year(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: str = DEFAULT_YEAR,
) -> DataFrame:
    """Write the audit file for one fiscal year: opening entries, then only that year's lines."""
    outputs = AuditOutputs(
        table=output_folder(spark, "audit_file_fiscal_year", output_dir)
    )
    books = Books(spark, data_dir)
    return run_audit_job(
        books, year, outputs, apply_fiscal_window=True, include_carryforward=True
    )


def audit_file_legacy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the legacy audit file, with lettering, legacy rules and uncleaned labels."""
    table_path = output_folder(spark, "audit_file_legacy", output_dir)
    return run_legacy_job(Books(spark, data_dir), table_path)


def carry_forward_file(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date: str = OpeningEntry.date,
    number: str = OpeningEntry.number,
    journal_name: str = OpeningEntry.journal_name,
) -> DataFrame:
    """Write opening balances to a separate file as carry-forward entries in the audit schema."""
    books = Books(spark, data_dir)
    entry = OpeningEntry(date, number, journal_name=journal_name)
    carry_forward = carry(books.opening_balances, books.accounts, entry)
    return write_ledger(
        carry_forward, output_folder(spark, "carry_forward_file", output_dir)
    )


def audit_text_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the audit file as pipe-delimited text and read the records back."""
    books = Books(spark, data_dir)
    output_path = output_folder(spark, "audit_text_export", output_dir)
    entries = CURRENT.sorted_entries(books.lines_with_sides, books.maps, books.rules())
    write_pipe_text(entries, output_path)
    return read_records(spark, output_path)
