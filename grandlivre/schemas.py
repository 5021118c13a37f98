"""Schemas for the input tables and the audit file."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
NUMBER = LongType()
DATE = DateType()
AMOUNT = DecimalType(18, 2)
TOTAL = DecimalType(38, 2)


@dataclass(frozen=True)
class Field:
    """A column definition: internal name, data type and header in exported files."""

    name: str
    type: DataType
    heading: str
    required: bool = True


@dataclass(frozen=True)
class Table:
    """An input table and the columns that a job requires from it."""

    name: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )


# Headings match the headers in the accounting system's exports and manually maintained mappings.
LINE_FIELDS = (
    Field("doc_number", NUMBER, "Document Number"),
    Field("doc_type", TEXT, "Document Type"),
    Field("header_text", TEXT, "Document Header Text"),
    Field("posting_date", DATE, "Posting Date"),
    Field("document_date", DATE, "Document Date"),
    Field("entry_date", DATE, "Entry Date"),
    Field("gl_account", NUMBER, "G/L Account"),
    Field("offset_acct", NUMBER, "Offsetting acct no."),
    Field("reference", TEXT, "Reference"),
    Field("text", TEXT, "Text"),
    Field("amount", AMOUNT, "Amount in local currency"),
    Field("assignment", TEXT, "Assignment"),
)
CURRENCY_FIELDS = (
    Field("amount_doc", AMOUNT, "Amount in doc. curr."),
    Field("doc_currency", TEXT, "Document currency"),
    Field("local_currency", TEXT, "Local Currency"),
)
GROUP_CURRENCY_FIELDS = (
    Field("amount_local2", AMOUNT, "Amount in loc.curr.2"),
    Field("local_currency2", TEXT, "Local currency 2"),
)
# Some exports have debit and credit columns alongside the signed amount. Missing ones read as null.
SIDE_FIELDS = tuple(
    Field(side, AMOUNT, side, required=False) for side in ("Debit", "Credit")
)

POSTED = Table("gl_posted", LINE_FIELDS)
PARKED = Table("gl_parked", LINE_FIELDS)
POSTED_WITH_SIDES = Table("gl_posted", LINE_FIELDS + SIDE_FIELDS)
PARKED_WITH_SIDES = Table("gl_parked", LINE_FIELDS + SIDE_FIELDS)
POSTED_WITH_CURRENCIES = Table(
    "gl_posted", LINE_FIELDS + CURRENCY_FIELDS + GROUP_CURRENCY_FIELDS
)
PARKED_WITH_CURRENCIES = Table("gl_parked", LINE_FIELDS + CURRENCY_FIELDS)
OPENING_BALANCES = Table(
    "opening_balances",
    (Field("gl_account", NUMBER, "G/L acct"), Field("balance", AMOUNT, "Balance")),
)
EXPORT_LINES = Table(
    "gl_export_lines",
    (
        Field("line_id", NUMBER, "line_id"),
        Field("file_name", TEXT, "file_name"),
        Field("raw_line", TEXT, "raw_line"),
    ),
)

# Row position in a mapping file. Corrections are appended, so keep the highest position per key.
POSITION = Field("ord", NUMBER, "ord")
ACCOUNT_MAP = Table(
    "account_map",
    (
        POSITION,
        Field("account", NUMBER, "G/L Account #"),
        Field("fr_map", NUMBER, "FrMap"),
        Field("fr_label", TEXT, "FEC Compliant"),
    ),
)
HEADER_MAP = Table(
    "header_map",
    (
        POSITION,
        Field("doc_header", TEXT, "DocHeader"),
        Field("label_fr", TEXT, "JournalLib_FR"),
    ),
)
CODE_MAP = Table(
    "code_map",
    (
        POSITION,
        Field("journal_code", TEXT, "JournalCode"),
        Field("label_fr", TEXT, "JournalLib_FR"),
    ),
)
VENDOR_MAP = Table(
    "vendor_map",
    (POSITION, Field("vendor_no", NUMBER, "No"), Field("vendor_name", TEXT, "Name")),
)
LABEL_RULES = Table(
    "label_rules",
    (
        Field("seq", NUMBER, "seq"),
        Field("profile", TEXT, "profile"),
        Field("target", TEXT, "target"),
        Field("phase", IntegerType(), "phase"),
        Field("kind", TEXT, "kind"),
        Field("pattern", TEXT, "pattern"),
        Field("replacement", TEXT, "replacement"),
    ),
)
FREE_TEXTS = Table(
    "documents", (Field("doc_id", NUMBER, "doc_id"), Field("text", TEXT, "text"))
)

LINE_COLUMNS = POSTED.columns

# The columns of the audit file, in order. The two profiles spell the last one differently.
AUDIT_COLUMNS = [
    "JournalCode",
    "JournalLib",
    "EcritureNum",
    "EcritureDate",
    "CompteNum",
    "CompteLib",
    "CompAuxNum",
    "CompAuxLib",
    "PieceRef",
    "PieceDate",
    "EcritureLib",
    "Debit",
    "Credit",
    "EcritureLet",
    "DateLet",
    "ValidDate",
    "MontantDevise",
    "ldevise",
]
LEGACY_AUDIT_COLUMNS = [*AUDIT_COLUMNS[:-1], "Idevise"]
AUDIT_DATES = ("EcritureDate", "PieceDate", "ValidDate")
AUDIT_AMOUNTS = ("Debit", "Credit")
AUDIT_TEXTS = tuple(
    name for name in AUDIT_COLUMNS if name not in AUDIT_DATES + AUDIT_AMOUNTS
)
AUDIT_SCHEMA = StructType(
    [
        StructField(
            name,
            DATE if name in AUDIT_DATES else AMOUNT if name in AUDIT_AMOUNTS else TEXT,
        )
        for name in AUDIT_COLUMNS
    ]
)

# Maps each free-text label in the audit file to its source column in the ledger.
LABEL_SOURCES = {
    "JournalLib": "header_text",
    "PieceRef": "reference",
    "EcritureLib": "text",
}
LABELS = tuple(LABEL_SOURCES)
