"""Test the transformations from ledger lines to audit entries against hand-computed results."""

from collections import Counter
from datetime import date
from decimal import Decimal

from grandlivre.operators.entries import combine_posted_and_parked
from grandlivre.operators.layout import OpeningEntry, carry, final_columns, transform
from grandlivre.operators.lookups import account_columns, deduplicate_by_key
from grandlivre.operators.profiles import CURRENT, LEGACY
from grandlivre.schemas import VENDOR_MAP
from tests.helpers import DEFAULT_DATE, make_df, line, collect_row_counts

MAPS = {
    "account_map": [(1, 600, 613, "Locations d'été")],
    "header_map": [(1, "Invoice run", "VI"), (2, "Tidy", "Rangé")],
    "code_map": [(1, "VI", "Achats"), (2, "GJ", "Opérations"), (3, "99", "GJ")],
    "vendor_map": [(1, 7, "Aube")],
}


def labels_by_document(entries):
    columns = ["doc_number", "JournalLib", "PieceRef", "EcritureLib"]
    return {doc: tuple(labels) for doc, *labels in entries.select(columns).collect()}


def test_posted_documents_supersede_parked_even_with_null_number_or_amount(spark):
    posted = make_df(spark, [line(1, None), line(None)])
    parked = make_df(spark, [line(None), line(1), line(2), line(2)])
    assert collect_row_counts(
        combine_posted_and_parked(posted, parked), "source", "doc_number"
    ) == Counter([("posted", 1), ("posted", None), ("parked", 2), ("parked", 2)])


def test_deduplicate_keeps_latest_row_even_with_null_value(spark):
    rows = [(3, 1, "b"), (1, 1, "a"), (2, 2, "c"), (4, 2, None), (5, None, "d")]
    latest = deduplicate_by_key(make_df(spark, rows, VENDOR_MAP.schema), "vendor_no")
    assert dict(latest.collect()) == {1: "b", 2: None}


def test_transform_fills_all_columns(books_of):
    books = books_of(gl_posted=[line(5, "-2.50", offset_acct=7, text=None)], **MAPS)
    assert final_columns(transform(books.lines, books.maps)).collect() == [
        (
            "GJ",
            "Opérations",
            "5",
            DEFAULT_DATE,
            "613600",
            "Locations d'été",
            "FAube",
            "Aube",
            None,
            DEFAULT_DATE,
        )
        + ("Opérations de Aube", 0, Decimal("-2.50"), "", "", DEFAULT_DATE, "", "")
    ]


def test_unmapped_account_number_is_prefixed_or_null(books_of):
    books = books_of(gl_posted=[line(gl_account=1), line(gl_account=None)], **MAPS)
    with_prefix = account_columns(books.lines, books.accounts)
    without_prefix = account_columns(books.lines, books.accounts, unmapped_prefix=None)
    assert set(collect_row_counts(with_prefix, "CompteNum", "CompteLib")) == {
        ("<NA>1", "1"),
        (None, None),
    }
    assert set(collect_row_counts(without_prefix, "CompteNum", "CompteLib")) == {
        (None, "1"),
        (None, None),
    }


def test_current_profile_translates_replaces_codes_and_cleans_labels(books_of):
    posted = [
        line(
            1, text="12 - rent   d'hôtel", header_text="Invoice run", reference="n° 4"
        ),
        line(2, text="123", header_text="2018"),
        line(3, text="55 bank", header_text="Tidy", reference="19/4"),
        line(4, text="mk0638", doc_type="99", reference="&"),
        line(5, text="AF17", reference=""),
        line(6, text="working meals", doc_type=None, document_date=None),
    ]
    rules = [
        (1, "current", "EcritureLib", 1, "literal", "rent d", "loyer d"),
        (2, "current", "JournalLib", 2, "literal", "Achats", "Achats divers"),
        (3, "current", "EcritureLib", 3, "literal", "MEALS", "REPAS"),
    ]
    books = books_of(gl_posted=posted, label_rules=rules, **MAPS)
    assert labels_by_document(
        CURRENT.entries(books.lines, books.maps, books.rules())
    ) == {
        1: ("ACHATS DIVERS", "N 4", "LOYER DHOTEL"),
        2: ("OPERATIONS", "OPERATIONS 20190315", "OPERATIONS2"),
        3: ("RANGE", "4", "RANGE"),
        4: ("OPERATIONS", "ET ", "FACTURE COUPA"),
        5: ("OPERATIONS", "", "DEPRECIATION DELOCATIONS D'ÉTÉ"),
        6: (None, "", "REPAS DE TRAVAIL"),
    }


def test_legacy_profile_sets_reconciliation_fields_and_skips_cleaning(books_of):
    posted = [
        line(1, text="12 d'été  &", assignment="A1"),
        line(2, text=None, reference="é"),
    ]
    books = books_of(gl_posted=posted, **MAPS)
    entries = LEGACY.entries(books.lines, books.maps, books.rules(LEGACY.name))
    assert labels_by_document(entries) == {
        1: ("Opérations", "Opérations 20190315", " D'ÉTÉ  &"),
        2: ("Opérations", "é", "OPÉRATIONS2"),
    }
    assert set(collect_row_counts(entries, "EcritureLet", "DateLet")) == {
        ("A1", "20190315"),
        (None, ""),
    }


def test_carry_forward_uses_given_opening_entry_and_preserves_credit_sign(books_of):
    books = books_of(opening_balances=[(600, Decimal(-5)), (600, None)], **MAPS)
    entry = OpeningEntry("2019-10-01", "AN2", journal_name="REPORT")
    opening_date = date(2019, 10, 1)
    assert carry(books.opening_balances, books.accounts, entry).collect() == [
        (
            "AN",
            "REPORT",
            "AN2",
            opening_date,
            "613600",
            "Locations d'été",
            "",
            "",
            "",
            opening_date,
            "",
            0,
            -5,
        )
        + ("", "", opening_date, "", "")
    ]
