"""Tests that totals reconcile across reports."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by

from grandlivre.catalog import discover_reports
from grandlivre.operators.layout import carry
from grandlivre.plans.balances.closing import compute_closing_balances
from tests.helpers import line, collect_row_counts, values

REPORTS = discover_reports()


@pytest.fixture
def run(spark, awkward_dir):
    return lambda name: REPORTS[name](spark, awkward_dir)


def test_unbalanced_documents_sum_to_balance_check_difference(run):
    differences = values(run("unbalanced_documents"), "difference")
    assert [sum(differences)] == values(run("balance_check"), "difference")


def test_last_running_balance_equals_closing_balance(run):
    last_balance_df = (
        run("account_running_balance")
        .groupBy("gl_account")
        .agg(max_by("balance", "line_no"))
    )
    assert collect_row_counts(last_balance_df) <= collect_row_counts(
        run("trial_balance"), "gl_account", "closing"
    )


def test_retained_source_rows_reconcile_with_fiscal_year_audit_file(run):
    retained_df = run("source_reconciliation").filter("outcome = 'kept'")
    audit_totals_df = run("audit_file_fiscal_year").agg(
        count("*"), F.sum("Debit"), F.sum("Credit")
    )
    assert (
        retained_df.agg(*map(F.sum, ["lines", "debit", "credit"])).first()
        == audit_totals_df.first()
    )


def test_closing_balances_are_carried_forward_on_mapped_accounts(books_of, caplog):
    dates_by_amount = {
        1: date(2018, 9, 30),
        20: date(2018, 10, 1),
        300: date(2019, 12, 31),
    }
    dates_by_amount[9] = date(2020, 1, 1)
    books = books_of(
        gl_posted=[
            line(1, sign * amount, gl_account=account, posting_date=posting_date)
            for amount, posting_date in dates_by_amount.items()
            for sign, account in ((1, 6), (-1, 5))
        ],
        opening_balances=[(6, 4000), (5, -4000)],
        account_map=[
            (1, 6, 613, ""),
            (2, 5, 512, ""),
            (3, 2, 120, ""),
            (4, 1, 110, ""),
        ],
    )
    input_dfs = books.lines, books.opening_balances, books.accounts
    carry_forward_df = carry(
        compute_closing_balances(*input_dfs, "2019"), books.accounts
    )
    expected = {("1202", 320, 0), ("1101", 4001, 0), ("5125", 0, -4321)}
    assert (
        set(collect_row_counts(carry_forward_df, "CompteNum", "Debit", "Credit"))
        == expected
    )

    with pytest.raises(ValueError, match="Account 5 is not mapped"):
        compute_closing_balances(*input_dfs, "2019", result_account=5)
    compute_closing_balances(
        *input_dfs[:2], books.accounts.filter("account > 2"), "2019"
    )
    assert "No account is mapped to a prefix in 12" in caplog.text
