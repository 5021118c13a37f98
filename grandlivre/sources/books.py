"""Lazy access to a company's ledger exports, mapping tables and rules."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from grandlivre import schemas
from grandlivre.operators.entries import combine_posted_and_parked, drop_null_amount
from grandlivre.operators.lookups import Maps, deduplicate_by_key
from grandlivre.rulebook import RuleBook
from grandlivre.sources.tables import read_table, infer_separator
from grandlivre.workspace import materialize_as_table


class Books:
    """Loader for the jobs' input tables.

    Each table is read from the location passed under its name, such as ``gl_posted="in/gl.csv"``,
    and defaults to ``<folder>/<name>.parquet``. If no field contains a line break, pass
    ``line_breaks=False`` so that delimited files can be split across tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        *,
        line_breaks: bool = True,
        **locations: str,
    ) -> None:
        self.spark = spark
        self._folder = folder
        self._line_breaks = line_breaks
        self._locations = locations

    def read(self, table: schemas.Table) -> DataFrame:
        """Read all rows of a table using its declared schema."""
        if table.name in self._locations:
            return read_table(
                self.spark, self._locations[table.name], table, self._line_breaks
            )
        if self._folder is None:
            raise ValueError(f"No location is given for {table.name}")
        return read_table(self.spark, f"{self._folder}/{table.name}.parquet", table)

    def parsed_once(self, *tables: schemas.Table) -> list[DataFrame]:
        """Read tables like ``read``, but materialize delimited inputs as Parquet.

        Jobs that scan individual columns before reading full rows would otherwise reparse the
        files on every scan. All tables are checked for required columns before any is materialized.
        """
        validated = [
            (self.read(table), self._locations.get(table.name, "")) for table in tables
        ]
        return [
            materialize_as_table(df) if infer_separator(path) else df
            for df, path in validated
        ]

    @cached_property
    def posted(self) -> DataFrame:
        return self.read(schemas.POSTED)

    @cached_property
    def parked(self) -> DataFrame:
        return self.read(schemas.PARKED)

    @cached_property
    def opening_balances(self) -> DataFrame:
        return self.read(schemas.OPENING_BALANCES)

    @cached_property
    def lines(self) -> DataFrame:
        """Posted and still-parked ledger lines with a non-null amount."""
        return drop_null_amount(combine_posted_and_parked(self.posted, self.parked))

    @cached_property
    def lines_with_sides(self) -> DataFrame:
        """Ledger lines with source debit and credit as ``own_debit``/``own_credit``, or null."""
        lines = combine_posted_and_parked(
            *self.parsed_once(schemas.POSTED_WITH_SIDES, schemas.PARKED_WITH_SIDES)
        )
        column_renames = {"Debit": "own_debit", "Credit": "own_credit"}
        return drop_null_amount(lines).withColumnsRenamed(column_renames)

    @cached_property
    def lines_with_currencies(self) -> DataFrame:
        """Ledger lines with currency columns, which must be present in the exports."""
        posted = self.read(schemas.POSTED_WITH_CURRENCIES)
        return drop_null_amount(
            combine_posted_and_parked(posted, self.read(schemas.PARKED_WITH_CURRENCIES))
        )

    @cached_property
    def accounts(self) -> DataFrame:
        return deduplicate_by_key(self.read(schemas.ACCOUNT_MAP), "account")

    @cached_property
    def headers(self) -> DataFrame:
        return deduplicate_by_key(self.read(schemas.HEADER_MAP), "doc_header")

    @cached_property
    def codes(self) -> DataFrame:
        return deduplicate_by_key(self.read(schemas.CODE_MAP), "journal_code")

    @cached_property
    def vendors(self) -> DataFrame:
        return deduplicate_by_key(self.read(schemas.VENDOR_MAP), "vendor_no")

    @property
    def maps(self) -> Maps:
        return Maps(self.accounts, self.headers, self.codes, self.vendors)

    def rules(self, profile: str = "current") -> RuleBook:
        """Load the rewrite rules for a profile."""
        return RuleBook.from_table(self.read(schemas.LABEL_RULES), profile)
