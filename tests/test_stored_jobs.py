"""Tests for failure recovery and idempotency of jobs that persist state to disk."""

from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, month, raise_error, when

from grandlivre.operators.layout import transform
from grandlivre.plans.audit.monthly import MonthlyAuditFile, audit_file_restart
from grandlivre.plans.audit.remap import CorrectableAuditTable
from grandlivre.plans.mapping.load import mapping_tables_load
from grandlivre.schemas import AUDIT_SCHEMA
from grandlivre.sinks.publishing import read_published
from tests.helpers import make_df, line, collect_row_counts, values, write_books


def inject_failure(df, column, condition):
    """Return ``df`` with ``column`` set to raise an error on rows matching ``condition``."""
    failing_col = when(condition, raise_error("stopped")).otherwise(col(column))
    return df.repartition(2).withColumn(column, failing_col)


def test_monthly_file_resumes_after_failure_without_rewriting_complete_months(
    spark, tmp_path
):
    dates = [
        date(2019, 1, 31),
        date(2019, 1, 1),
        date(2019, 2, 1),
        date(2019, 3, 1),
        None,
    ]
    entries_df = make_df(spark, [{"EcritureDate": day} for day in dates], AUDIT_SCHEMA)
    audit_file = MonthlyAuditFile(spark, str(tmp_path))
    with pytest.raises(PySparkException, match="stopped"):
        failing_df = inject_failure(entries_df, "Debit", month("EcritureDate") == 2)
        audit_file.resume(failing_df, "same", steps=4)
    completed_before = audit_file.complete_months()
    mtimes = {
        file: file.stat().st_mtime_ns
        for file in Path(completed_before["2019-01"]).iterdir()
    }
    assert list(completed_before) == ["2019-01"]
    assert audit_file.read().count() == 2

    audit_file.resume(entries_df, "same", steps=2)
    assert sorted(audit_file.complete_months()) == [
        "2019-01",
        "2019-02",
        "2019-03",
        "none",
    ]
    assert audit_file.complete_months()["2019-01"] == completed_before["2019-01"]
    assert {file: file.stat().st_mtime_ns for file in mtimes} == mtimes
    assert collect_row_counts(audit_file.read()) == collect_row_counts(entries_df)


def test_monthly_file_rejects_resume_with_changed_inputs(spark, tmp_path):
    audit_file_restart(
        spark, write_books(tmp_path, gl_posted=[line()]), f"{tmp_path}/out", 1
    )
    tables_with_new_map = {"gl_posted": [line()], "code_map": [(1, "GJ", "OD")]}
    for changed_tables in ({"gl_posted": [line(2)]}, tables_with_new_map):
        with pytest.raises(ValueError, match="other inputs"):
            audit_file_restart(
                spark, write_books(tmp_path, **changed_tables), f"{tmp_path}/out"
            )


def test_remap_updates_only_changed_lines_and_logs_them_once(
    spark, books_of, tmp_path, monkeypatch
):
    posted = [line(1, text=None, offset_acct=7)] * 2 + [line(2), line(3, offset_acct=8)]
    old_books = books_of(gl_posted=posted, vendor_map=[(1, 7, "Aube"), (2, 8, "&")])
    new_books = books_of(vendor_map=[(1, 7, "Brume"), (2, 8, " & ")])
    table = CorrectableAuditTable(spark, str(tmp_path))
    table.build(old_books.lines, old_books.maps, old_books.rules())

    def failing_merge(*_):
        raise OSError("stopped between the log and the table")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(table.entries, "merge", failing_merge)
        table.remap(new_books.maps, new_books.rules())
    assert table.remap(new_books.maps, new_books.rules())
    assert not table.remap(new_books.maps, new_books.rules())

    assert collect_row_counts(
        table.entries.read(), "CompAuxNum", "EcritureLib"
    ) == Counter([("FBrume", "GJ DE BRUME")] * 2 + [(None, "LOYER"), ("F & ", "LOYER")])
    assert collect_row_counts(
        table.change_log.read(), "old_EcritureLib", "new_CompAuxLib"
    ) == Counter([("GJ DE AUBE", "Brume")] * 2)


def test_remap_reprocesses_only_lines_with_changed_mappings(
    spark, books_of, tmp_path, monkeypatch
):
    books = books_of(
        gl_posted=[line(number, offset_acct=number) for number in range(200)]
    )
    table = CorrectableAuditTable(spark, str(tmp_path))
    input_counts = []
    table.build(books.lines, books.maps, books.rules())

    def counting_transform(lines_df, maps):
        input_counts.append(lines_df.count())
        return transform(lines_df, maps)

    monkeypatch.setattr("grandlivre.plans.audit.remap.transform", counting_transform)
    assert table.remap(books_of(vendor_map=[(1, 7, "Aube")]).maps, books.rules())
    assert input_counts[-1] == 1
    assert collect_row_counts(
        table.change_log.read(), "EcritureNum", "new_CompAuxLib"
    ) == {("7", "Aube"): 1}


def test_mapping_load_writes_lookup_tables_and_quarantines_null_keys(spark, tmp_path):
    data_dir = write_books(
        tmp_path, vendor_map=[(1, 7, "Aube"), (2, 7, None), (3, None, "Cime")]
    )
    mapping_tables_load(spark, data_dir, f"{data_dir}/out")
    assert read_published(spark, f"{data_dir}/out/vendor_map").collect() == [
        (7, 2, None, 2, True)
    ]
    assert values(read_published(spark, f"{data_dir}/out/rows_without_key"), "ord") == [
        3
    ]
