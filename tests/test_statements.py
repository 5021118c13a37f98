"""Tests that jobs and reports match their reference SQL statement, where one exists."""

import pytest

from grandlivre.catalog import discover_reports
from grandlivre.statements import get_statement, statement_files
from tests.helpers import assert_equals_sql

REPORTS = discover_reports()
REPORTS_WITH_SQL = [name for name in REPORTS if name in statement_files()]


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_report_matches_sql_on_edge_cases(spark, awkward_dir, name):
    assert_equals_sql(
        REPORTS[name](spark, awkward_dir), get_statement(name), awkward_dir
    )


@pytest.mark.parametrize(
    "name",
    [
        "audit_file",
        "audit_file_restart",
        "audit_file_validation",
        "balance_check",
        "ledger_column_profile",
        "account_running_balance",
        "correction_chains",
        "vendor_clusters",
        "frequent_labels",
        "rule_hit_counts",
    ],
)
def test_report_matches_sql_on_empty_input(spark, empty_dir, name):
    assert_equals_sql(REPORTS[name](spark, empty_dir), get_statement(name), empty_dir)
