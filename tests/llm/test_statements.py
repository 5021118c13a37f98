"""Test corpus reports that have a reference SQL statement against its result in DuckDB."""

from collections import Counter

import duckdb
import pytest

from grandlivre.llm import reports
from grandlivre.statements import get_statement
from tests.helpers import collect_row_counts


@pytest.mark.parametrize(
    "report",
    [
        reports.near_duplicate_documents,
        reports.repeated_passage_cuts,
        reports.near_duplicate_embeddings,
        reports.url_verdicts,
    ],
)
def test_report_matches_sql_on_sample_corpus(spark, sample_dir, report):
    result = report(spark, sample_dir)
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "pages"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(get_statement(report.__name__))
        assert result.columns == expected.columns
        assert collect_row_counts(result) == Counter(expected.fetchall())
