"""Test that corpus results are unchanged after an executor's shuffle files are lost."""

import pytest

from grandlivre.llm import reports
from tests.test_executor_loss import simulate_executor_loss


@pytest.mark.parametrize(
    "report", [reports.repeated_passage_cuts, reports.packed_pieces]
)
def test_result_is_unchanged_after_executor_loss(spark, sample_dir, report):
    result_df = report(spark, sample_dir)
    expected = sorted(result_df.collect())
    simulate_executor_loss(spark)
    assert sorted(result_df.collect()) == expected
