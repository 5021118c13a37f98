"""Tests for detecting duplicate lines in ledger exports."""

from grandlivre.plans.controls.documents import find_duplicate_rows
from tests.helpers import get_final_plan, make_df, line, collect_row_counts


def test_only_rows_with_matching_hashes_are_compared_on_all_columns(spark):
    # Spark's hash functions skip nulls, so these two distinct lines collide.
    colliding_lines = [
        line(1, reference="A", text=None),
        line(1, reference=None, text="A"),
    ]
    duplicates_df = find_duplicate_rows(
        make_df(spark, [*colliding_lines, *[line(None)] * 3, *map(line, range(2, 50))])
    )
    assert collect_row_counts(
        duplicates_df, "doc_number", "copies", "excess_amount"
    ) == {(None, 3, 20): 1}
    _, _, pre_shuffle_plan = get_final_plan(duplicates_df).partition(
        "hashpartitioning(doc_number"
    )
    assert "BroadcastHashJoin" in pre_shuffle_plan
