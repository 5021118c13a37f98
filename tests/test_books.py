"""Tests for reading ledger exports with Books."""

from grandlivre import schemas
from grandlivre.sources.books import Books
from grandlivre.sources.delimited import write_delimited
from tests.helpers import get_final_plan, make_df, line, collect_row_counts


def test_delimited_ledger_is_not_reparsed_on_each_action(spark, books_of, tmp_path):
    rows = {
        "gl_posted": [line(1, text='a,"\n'), line(2, None)],
        "gl_parked": [line(2), line(3)],
    }
    export_paths = {name: str(tmp_path / f"{name}.csv") for name in rows}
    for name, path in export_paths.items():
        write_delimited(make_df(spark, rows[name]), path, schemas.POSTED)
    lines_df = Books(spark, **export_paths).lines_with_sides
    assert "FileScan csv" not in get_final_plan(lines_df)
    assert collect_row_counts(lines_df) == collect_row_counts(
        books_of(**rows).lines_with_sides
    )
