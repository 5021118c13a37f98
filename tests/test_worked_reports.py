"""Tests for reports on small inputs against hand-computed results and column types."""

from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import pytest

from grandlivre.catalog import discover_reports
from tests.helpers import DEFAULT_DATE, line, write_books

REPORTS = discover_reports()
MONTH = "2019-03"
TYPES = {
    "n": "bigint",
    "i": "int",
    "s": "string",
    "d": "date",
    "b": "boolean",
    "f": "double",
    "a": "decimal(18,2)",
    "T": "decimal(38,2)",
    "r": "decimal(38,1)",
    "L": "array<bigint>",
}


def later(days):
    return DEFAULT_DATE + timedelta(days)


def rule(seq, pattern, replacement, profile="current"):
    return seq, profile, "EcritureLib", 1, "literal", pattern, replacement


@pytest.fixture
def check(spark, tmp_path):
    """Return a function that runs a report and asserts its column types and rows.

    ``type_codes`` holds one ``TYPES`` key per output column.
    """

    def assert_report(name, type_codes, expected, row_filter="true", **tables):
        result_df = REPORTS[name](spark, write_books(tmp_path, **tables))
        assert [dtype for _, dtype in result_df.dtypes] == [
            TYPES[code] for code in type_codes
        ]
        rows = result_df.filter(row_filter).collect()
        hashable_rows = [
            tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
        ]
        assert Counter(hashable_rows) == Counter(expected)

    return assert_report


LEDGER = {
    "gl_posted": [
        line(1, "10"),
        line(1, "-6", gl_account=401),
        line(1, "-4", gl_account=None),
        line(None, "3", posting_date=None),
        line(3, None),
    ],
    "gl_parked": [line(2, "-1"), line(3, "99"), line(None, "99")],
    "opening_balances": [(600, 5), (600, 5), (9, None)],
    "account_map": [(1, 600, 70, "Old"), (2, 600, 613, "Loyers"), (3, 401, 4, None)],
}


def test_trial_balance(check):
    expected = [
        (600, "613600", "Loyers", 10, 13, 1, 22),
        (401, "4401", "401", 0, 0, 6, -6),
        (None, None, None, 0, 0, 4, -4),
    ]
    check("trial_balance", "nssTTTT", expected, **LEDGER)


def test_running_balance_sorts_null_dates_last(check):
    expected = [
        (600, 1, DEFAULT_DATE, 1, 10, 20),
        (600, 2, DEFAULT_DATE, 2, -1, 19),
        (600, 3, None, None, 3, 22),
    ]
    check(
        "account_running_balance",
        "nndnaT",
        [*expected, (401, 1, DEFAULT_DATE, 1, -6, -6)],
        **LEDGER
    )


def test_month_balances_carry_forward_through_inactive_months(check):
    expected = [
        (600, "2019-02", 0, 0, 10),
        (600, MONTH, 2, 9, 19),
        (600, "2019-04", 0, 0, 19),
    ]
    row_filter = "gl_account = 600 AND month BETWEEN '2019-02' AND '2019-04'"
    check("account_month_balances", "nsnTT", expected, row_filter, **LEDGER)


def test_class_rollup_preserves_short_prefixes(check):
    expected = [(0, "", 5, 2, 13, 11, 2), (2, "61", 3, 1, 13, 1, 12)]
    expected += [(2, "4", 1, 1, 0, 6, -6), (2, "<NA>", 1, 0, 0, 4, -4)]
    check("account_class_rollup", "isnnTTT", expected, "depth IN (0, 2)", **LEDGER)


def test_account_flows_allocate_debit_across_credits(check):
    check(
        "account_flows",
        "ssnf",
        [("613", "4", 1, 6.0), ("613", "<NA>", 1, 4.0)],
        **LEDGER
    )


def test_journal_totals_distinguish_null_month_from_subtotals(check):
    expected = [
        ("journal_month", "GJ", None, "GJ", 1, 0, 3, 0, 3),
        ("month", None, None, None, 1, 0, 3, 0, 3),
        ("journal", "GJ", None, "GJ", 5, 2, 13, 11, 2),
        ("all", None, None, None, 5, 2, 13, 11, 2),
    ]
    check("journal_month_totals", "ssssnnTTT", expected, "month IS NULL", **LEDGER)


def test_unbalanced_documents(check):
    expected = [
        (2, "parked", 1, 0, 1, -1, DEFAULT_DATE),
        (None, "posted", 1, 3, 0, 3, None),
    ]
    check("unbalanced_documents", "nsnTTTd", expected, **LEDGER)


def test_source_reconciliation(check):
    expected = [
        ("posted", "kept", 3, 10, 10),
        ("posted", "outside_year", 1, 3, 0),
        ("posted", "no_amount", 1, 0, 0),
        ("parked", "kept", 1, 0, 1),
        ("parked", "superseded", 2, 198, 0),
        ("opening", "kept", 2, 10, 0),
        ("opening", "no_amount", 1, 0, 0),
    ]
    check("source_reconciliation", "ssnTT", expected, **LEDGER)


def test_median_exchange_rate_averages_two_middle_values(check):
    currencies = {"doc_currency": "USD", "local_currency": "EUR"}
    amounts = [(2, 2, 1.0), (-2, -4, 2.0), (0, 1, None)]
    posted = [
        line(1, local, amount_doc=foreign, **currencies)
        for local, foreign, _ in amounts
    ]
    expected = [
        (1, 600, DEFAULT_DATE, local, foreign, "USD", rate, 1.5)
        for local, foreign, rate in amounts
    ]
    check(
        "foreign_currency_amounts", "nndaasff", expected, gl_posted=[*posted, line(2)]
    )


def test_tax_rates_are_rounded_once_and_away_from_zero(check):
    amounts = [
        (1, "-100", 1),
        (1, "-20", 2),
        (2, "1000", 3),
        (2, "-0.5", 4),
        (3, "7", 4),
    ]
    amounts += [(4, "100000000.01", 3), (4, "50000", 4), (4, "9", 5), (None, "9", 1)]
    expected = [
        (MONTH, "sales", 20, 1, 100, 20),
        (MONTH, "purchases", Decimal("-0.1"), 1, 1000, -0.5),
        (MONTH, "purchases", None, 1, 0, 7),
        (MONTH, "purchases", 0, 1, Decimal("100000000.01"), 50000),
    ]
    posted = [
        line(number, amount, gl_account=account) for number, amount, account in amounts
    ]
    accounts = [
        (n, n, prefix, "") for n, prefix in enumerate([706, 44571, 218, 44566, 64], 1)
    ]
    check("vat_by_rate", "ssrnTT", expected, gl_posted=posted, account_map=accounts)


VENDORS = [(1, 7, "Aube"), (2, 8, "Old"), (3, 8, "Aube"), (4, 9, None)]


def bill(doc_number, amount, days=0, vendor=7, **overrides):
    return line(
        doc_number, amount, offset_acct=vendor, posting_date=later(days), **overrides
    )


def test_same_name_vendors_have_separate_balances_and_colliding_auxiliary_numbers(
    check,
):
    posted = [
        bill(1, 5),
        bill(None, -2, 3),
        bill(2, -1, vendor=8),
        bill(3, 9, vendor=9),
    ]
    tables = {"gl_posted": posted, "vendor_map": VENDORS}
    expected = [(7, "FAube", "Aube", 2, 1, 5, 2, 3, DEFAULT_DATE, later(3))]
    expected += [(8, "FAube", "Aube", 1, 1, 0, 1, -1, DEFAULT_DATE, DEFAULT_DATE)]
    check("vendor_balances", "nssnnTTTdd", expected, **tables)
    check("auxiliary_number_collisions", "sLnT", [("FAube", (7, 8), 3, 8)], **tables)


def test_payments_are_allocated_fifo_with_ties_broken_by_document_number(check):
    posted = [bill(2, 5), bill(1, 4), bill(3, -6, -1), bill(4, -4, 9), bill(5, 0)]
    expected = [
        (7, 1, 3, 4, -1),
        (7, 2, 3, 2, -1),
        (7, 2, 4, 3, 9),
        (7, None, 4, 1, None),
    ]
    check(
        "vendor_payment_allocation",
        "nnnTi",
        expected,
        gl_posted=posted,
        vendor_map=VENDORS,
    )


def test_duplicate_invoices_match_within_thirty_days(check):
    references = [
        (1, 0, "a-1"),
        (2, 30, "A 1"),
        (3, 61, "A1"),
        (4, 0, "--"),
        (5, 0, "--"),
    ]
    posted = [
        bill(number, 5, days, reference=text) for number, days, text in references
    ]
    expected = [(7, 1, 2, "A1", 5, 30)]
    check(
        "duplicate_vendor_invoices",
        "nnnsTi",
        expected,
        gl_posted=posted,
        vendor_map=VENDORS,
    )


def test_similar_names_are_clustered_transitively(check):
    names = ["Straße-A", "strassexy", "STRASSEXYZZ", "&", "&"]
    vendors = [(n, n, name) for n, name in enumerate(names)]
    expected_pairs = [(0, 1, *names[:2], 2), (1, 2, *names[1:3], 2)]
    check("similar_vendor_names", "nnssi", expected_pairs, vendor_map=vendors)
    expected_clusters = [(n, 0, names[0], 3) for n in range(3)] + [
        (3, 3, "&", 1),
        (4, 4, "&", 1),
    ]
    check("vendor_clusters", "nnsn", expected_clusters, vendor_map=vendors)


def test_lettering_groups_and_clearing_clusters(check):
    entries = [
        (1, 5, "A"),
        (2, -5, "A"),
        (2, 1, "B"),
        (3, -1, "B"),
        (4, 0, "a"),
        (5, 0, ""),
    ]
    posted = [
        line(n, amount, assignment=key, entry_date=later(n))
        for n, amount, key in entries
    ]
    expected_groups = [
        (600, "A", 2, 2, 0, True, later(2)),
        (600, "B", 2, 2, 0, True, later(3)),
    ]
    expected_groups += [(600, "a", 1, 1, 0, False, None)]
    check("lettering_groups", "nsnnTbd", expected_groups, gl_posted=posted)
    check(
        "clearing_clusters", "nnn", [(1, 1, 3), (2, 1, 3), (3, 1, 3)], gl_posted=posted
    )


def test_offsetting_lines_are_paired_in_date_order(check):
    posted = [
        bill(1, 5),
        bill(1, 5),
        bill(9, 5, 1),
        bill(3, -5, -2),
        bill(2, -5, 4),
        bill(4, 0),
    ]
    expected = [(600, 5, 1, 1, 3, -2), (600, 5, 2, 1, 2, 4)]
    check("offsetting_line_pairs", "nannni", expected, gl_posted=posted)


def test_header_conflicts_count_nulls_and_prefer_non_null_on_ties(check):
    posted = [line(1, reference=text) for text in ("b", None, "a")] + [
        line(None, reference="x")
    ]
    posted += [line(2, doc_type=doc_type) for doc_type in (None, None, "GJ")] + [
        line(None)
    ]
    expected = [(1, "reference", 3, "a", 2), (2, "doc_type", 2, None, 1)]
    check("document_header_conflicts", "nsnsn", expected, gl_posted=posted)


def test_duplicate_lines_must_match_on_all_columns(check):
    posted = [line()] * 3 + [line(local_currency2="USD")] + [line(None, None)] * 2
    expected = [
        (1, DEFAULT_DATE, 600, "Loyer", 10, 3, 20),
        (None, DEFAULT_DATE, 600, "Loyer", None, 2, None),
    ]
    check("repeated_lines", "ndnsanT", expected, gl_posted=posted)


def test_late_postings_use_lower_median(check):
    posted = [line(entry_date=later(lag)) for lag in (-1, 2, 16, 17)] + [
        line(entry_date=None)
    ]
    check("late_postings", "ssnnnii", [("GJ", MONTH, 4, 1, 1, 2, 17)], gl_posted=posted)


def test_correction_chains_and_cycles(check):
    references = {1: "1", 2: "1", 3: "2", 4: "02", 5: "6", 6: "5"}
    expected = [(1, None, 1, 0, False), (2, 1, 1, 1, False), (3, 2, 1, 2, False)]
    expected += [(5, 6, None, None, True), (6, 5, None, None, True)]
    posted = [line(number, reference=text) for number, text in references.items()]
    check("correction_chains", "nnnib", expected, gl_posted=posted)


def test_document_number_gaps_and_chronology_breaks(check):
    posted = [
        line(n, entry_date=later(lag)) for n, lag in [(1, 5), (2, 5), (6, 9), (6, 3)]
    ]
    parked = [line(3), line(3), line(4, doc_type="BQ"), line(6), line(7)]
    expected_gaps = [("GJ", 3, 5, 3, 1, 2)]
    check(
        "document_number_gaps",
        "snnnnn",
        expected_gaps,
        gl_posted=posted,
        gl_parked=parked,
    )
    check(
        "chronology_breaks",
        "sndndi",
        [("GJ", 6, later(3), 2, later(5), 2)],
        gl_posted=posted,
    )


def test_parked_item_ageing_and_posted_differences(check):
    new_year = date(2020, 1, 1)
    parked = [line(2, "-3", entry_date=new_year), line(2, None, entry_date=None)]
    parked += [line(1, 4), line(1, 2, gl_account=None), line(1, 1, gl_account=7)]
    tables = {
        "gl_posted": [line(1, None), line(1, 2, gl_account=None)],
        "gl_parked": parked,
    }
    check("parked_item_ageing", "nnnTTdi", [(2, 2, 1, 0, 3, new_year, -1)], **tables)
    expected_differences = [(1, 600, 4, 0, -4, "both"), (1, 7, 1, 0, -1, "parked")]
    check("parked_posted_differences", "nnTTTs", expected_differences, **tables)


def test_mapping_coverage_label_origins_and_nearest_header(check):
    headers = ["Rent", "Bent", "Rentxxxxx"]
    tables = {
        "gl_posted": [line(1, "-2", header_text=text) for text in headers]
        + [line(text=None)],
        "header_map": [
            (1, "Rent", "BQ"),
            (2, "Bent", "x"),
            (3, "Bent", None),
            (4, "Cent", "C"),
        ],
        "code_map": [(1, "BQ", "Banque")],
    }
    expected_coverage = [
        ("header", "Rent", "used", 1, 2),
        ("header", "Cent", "unused", 0, 0),
    ]
    expected_coverage += [("header", text, "unmapped", 1, 2) for text in headers[1:]]
    check(
        "mapping_coverage", "sssnT", expected_coverage, "map_name = 'header'", **tables
    )
    expected_origins = [
        ("GJ", "both_maps", "text", 1, 1),
        ("GJ", "header", "text", 2, 2),
    ]
    check(
        "label_origins",
        "sssnn",
        [*expected_origins, ("GJ", "code", "number", 1, 1)],
        **tables
    )
    expected_nearest = [("Bent", 1, "Cent", "C", 1), ("Rentxxxxx", 1, None, None, None)]
    check("nearest_mapped_header", "snssi", expected_nearest, **tables)


def test_column_profile(check):
    posted = [line(text=text) for text in ("", "\xa0", "½", "a🏺", "a🏺", None)]
    expected = [
        ("posted", "text", 6, 1, 4, 2, 1, 2),
        ("parked", "text", 0, 0, 0, 0, 0, None),
    ]
    check(
        "ledger_column_profile",
        "ssnnnnnn",
        expected,
        "column_name = 'text'",
        gl_posted=posted,
    )


def test_rule_hit_counts_feeding_pairs_and_midword_hits(check):
    rules = [
        rule(1, "tax", "duty"),
        rule(2, "tax", "x"),
        rule(3, "duty", "x"),
        rule(4, "z", ""),
    ]
    posted = [line(text=text) for text in ("tax tax", "taxi", "taxi", "duty")]
    tables = {"gl_posted": posted, "label_rules": rules}
    target = "EcritureLib"
    expected_hits = [(1, target, 3, 3, 2, "active"), (2, target, 3, 0, 0, "shadowed")]
    expected_hits += [(3, target, 1, 4, 3, "active"), (4, target, 0, 0, 0, "unused")]
    check("rule_hit_counts", "nsnnns", expected_hits, **tables)
    check("rule_feeding_pairs", "nnsnns", [(1, 3, target, 2, 3, "tax tax")], **tables)
    expected_midword_hits = [(seq, target, "tax", 1, 2, "taxi") for seq in (1, 2)]
    check("rule_midword_hits", "nssnns", expected_midword_hits, **tables)


def test_label_cleaning_reports_lost_characters_collisions_and_profile_differences(
    check,
):
    posted = [line(text=text, reference="R") for text in ("éçç", "É", "É", "ß")]
    check(
        "lost_characters", "sisnn", [("EcritureLib", 199, "Ç", 2, 1)], gl_posted=posted
    )
    check("label_collisions", "snnss", [("E", 2, 3, "É", "éçç")], gl_posted=posted)
    expected_changes = [("EcritureLib", "ÉÇÇ", "E", 1), ("EcritureLib", "É", "E", 2)]
    check("audit_profile_comparison", "sssn", expected_changes, gl_posted=posted)


def test_validation_counts_lines_and_documents(check):
    posted = [line(1, 0), line(1, 0, document_date=None), line(None, offset_acct=7)]
    expected = [
        ("unmapped_account", 3, 1),
        ("zero_amount", 2, 1),
        ("missing_PieceDate", 1, 1),
    ]
    expected += [("missing_EcritureNum", 1, 0), ("separator_in_value", 1, 0)]
    tables = {"gl_posted": posted, "vendor_map": [(1, 7, "A|B")]}
    check("audit_file_validation", "snn", expected, "failing_lines > 0", **tables)


def test_working_meal_labels_are_corrected_after_translation(check):
    expected = [
        ("EcritureLib", "Working lunches", 1, "WORKING REPAS", "REPAS DE TRAVAIL")
    ]
    posted = [line(text="Working lunches")]
    rules = [rule(1, "lunches", "repas")]
    check("working_meals", "ssnss", expected, gl_posted=posted, label_rules=rules)


def test_completed_file_populates_only_settled_lettering_and_foreign_amounts(
    spark, tmp_path
):
    currency_fields = {"amount_doc": 12, "doc_currency": "USD", "local_currency": "EUR"}
    posted = [
        line(1, assignment="A", **currency_fields),
        line(2, -10, assignment="A", entry_date=later(1)),
    ]
    data_dir = write_books(tmp_path, gl_posted=[*posted, line(3, assignment="B")])
    entries_df = REPORTS["audit_file_completed"](spark, data_dir).orderBy("EcritureNum")
    assert entries_df.select(
        "EcritureLet", "DateLet", "MontantDevise", "ldevise"
    ).collect() == [
        ("A", "20190316", "12.00", "USD"),
        ("A", "20190316", "", ""),
        ("", "", "", ""),
    ]
