"""Test the audit job's output files, rerun behavior and handling of invalid input."""

import csv
from decimal import Decimal
from pathlib import Path

import pytest

from grandlivre.operators import joins
from grandlivre.plans.audit.job import (
    AuditOutputs,
    audit_file,
    audit_file_legacy,
    audit_text_export,
    carry_forward_file,
    run_audit_job,
)
from grandlivre.plans.audit.stages import balance_check, sort_entries
from grandlivre.schemas import AUDIT_COLUMNS, POSTED_WITH_SIDES
from grandlivre.sinks.audit_table import read_ledger
from grandlivre.sinks.publishing import current_path
from grandlivre.sources.books import Books
from grandlivre.statements import get_statement
from tests.awkward_books import RAW_LINES
from tests.helpers import (
    DEFAULT_DATE,
    assert_equals_sql,
    make_df,
    read_in_file_order,
    line,
    run_sql,
    values,
    write_books,
)


def assert_in_document_order(numbers):
    assert numbers == sorted(
        numbers, key=lambda number: (number is None, int(number or 0))
    )
    assert numbers[-1] is None


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("broadcast_limit", [joins.MAX_BROADCAST_BYTES, 0])
def test_table_and_text_outputs_are_sorted_across_files(
    spark, awkward_dir, tmp_path, monkeypatch, caplog, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_limit)
    outputs = AuditOutputs.in_folder(str(tmp_path))
    result = run_audit_job(Books(spark, awkward_dir), "2019", outputs)
    assert_equals_sql(result, get_statement("audit_file"), awkward_dir)
    assert "differ by" in caplog.text

    rows = read_in_file_order(current_path(outputs.table))
    assert_in_document_order([row["EcritureNum"] for row in rows])
    assert rows[0]["EcritureDate"] == "20190315"

    files, records = sorted(Path(current_path(outputs.text)).glob("*.txt")), []
    for file in files:
        with file.open(encoding="utf-8-sig", newline="") as stream:
            header, *data_rows = csv.reader(stream, delimiter="|")
        assert header == AUDIT_COLUMNS
        records += data_rows
    assert len(files) > 1
    body = b"".join(file.read_bytes().partition(b"\n")[2] for file in files)
    expected = run_sql(get_statement("audit_text_export"), awkward_dir)[
        "record"
    ].to_pylist()
    assert sorted(body.split(b"\n")) == sorted(
        "\n".join([*expected, ""]).encode().split(b"\n")
    )
    assert {len(record) for record in records} == {18}
    assert [record[2] for record in records] == [
        row["EcritureNum"] or " " for row in rows
    ]

    carry_forward = read_ledger(spark, outputs.carry_forward)
    assert_equals_sql(carry_forward, get_statement("carry_forward_file"), awkward_dir)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_opening_entries_come_first(spark, awkward_dir, tmp_path):
    outputs = AuditOutputs(str(tmp_path))
    run_audit_job(Books(spark, awkward_dir), "2019", outputs, include_carryforward=True)
    numbers = [row["EcritureNum"] for row in read_in_file_order(tmp_path / "current")]
    opening_count = numbers.count("AN000001")
    assert opening_count > 0
    assert_in_document_order(numbers[opening_count:])


def test_rerun_overwrites_table_and_balanced_ledger_logs_no_warning(
    spark, books_of, tmp_path, caplog
):
    outputs = AuditOutputs(str(tmp_path))
    for number in (1, 2):
        run_audit_job(
            books_of(gl_posted=[line(number), line(number, "-10.00")]), "2019", outputs
        )
    table = read_ledger(spark, outputs.table)
    assert (
        table.select("EcritureNum", "EcritureDate").collect()
        == [("2", DEFAULT_DATE)] * 2
    )
    assert "differ" not in caplog.text


@pytest.mark.parametrize(
    ("job", "outputs"),
    [
        (audit_file, {"audit_table": 1, "audit_text": 2, "carry_forward": 1}),
        (audit_file_legacy, {".": 1}),
        (carry_forward_file, {".": 1}),
        (audit_text_export, {".": 2}),
    ],
)
def test_standard_spark_readers_see_only_latest_run(
    spark, tmp_path_factory, tmp_path, job, outputs
):
    for size in (2, 1):
        raw_lines = [
            (i, "a.txt", text) for i, text in enumerate([RAW_LINES[0], "cut"] * size)
        ]
        tables = {"gl_posted": [line()] * size, "opening_balances": [(600, 1)] * size}
        input_dir = write_books(
            tmp_path_factory.mktemp("in"), gl_export_lines=raw_lines, **tables
        )
        job(spark, input_dir, str(tmp_path))
    for name, expected_count in outputs.items():
        reader = spark.read.format(
            "text" if any((tmp_path / name).rglob("*.txt")) else "parquet"
        )
        assert reader.load(str(tmp_path / name / "current")).count() == expected_count
        assert (
            reader.load(str(tmp_path / name), recursiveFileLookup=True).count()
            == expected_count
        )


def test_preserves_input_debit_and_credit_unless_overridden_by_amount(spark, tmp_path):
    cases = {
        (5, 1, -2): (5, 2),
        (-5, -1, 2): (-1, 5),
        (0, 1, 2): (1, 2),
        (5, None, None): (5, 0),
    }
    posted = [
        line(n, case[0], Debit=case[1], Credit=case[2]) for n, case in enumerate(cases)
    ]
    make_df(spark, posted, POSTED_WITH_SIDES.schema).write.parquet(f"{tmp_path}/own")
    input_dir = write_books(tmp_path, gl_parked=[line(9, "-3")])
    books = Books(spark, input_dir, gl_posted=f"{tmp_path}/own")
    result = run_audit_job(
        books, "2019", AuditOutputs(f"{tmp_path}/out"), unmapped_prefix="471"
    )
    debit_credit_rows = (
        result.orderBy("EcritureNum").select("Debit", "Credit").collect()
    )
    assert debit_credit_rows == [*cases.values(), (0, 3)]
    assert set(values(result, "CompteNum")) == {"471600"}


def test_small_ledger_writes_one_text_file_regardless_of_shuffle_partitions(
    spark, sample_dir, tmp_path, configure
):
    configure({"spark.sql.shuffle.partitions": "2000"})
    outputs = AuditOutputs.in_folder(str(tmp_path))
    run_audit_job(Books(spark, sample_dir), "2019", outputs)
    assert len(list(Path(current_path(outputs.text)).glob("*.txt"))) == 1


def test_missing_input_column_fails_before_writing(spark, sample_dir, tmp_path):
    books = Books(spark, sample_dir, opening_balances=f"{sample_dir}/gl_posted.parquet")
    with pytest.raises(ValueError, match="balance"):
        run_audit_job(books, "2019", AuditOutputs.in_folder(str(tmp_path)))
    assert not list(tmp_path.iterdir())


def test_balance_check_is_exact_to_the_cent(spark, tmp_path, caplog):
    posted = [line(amount="9999999999999999.99"), line(amount="-9999999999999999.98")]
    totals = balance_check(spark, write_books(tmp_path, gl_posted=posted))
    assert values(totals, "difference") == [Decimal("0.01")]
    assert "differ by 0.01" in caplog.text


@pytest.mark.usefixtures("as_on_a_cluster")
def test_sorted_entries_are_numbered_without_gaps_in_file_order(
    spark, awkward_dir, tmp_path
):
    numbered = sort_entries(spark, awkward_dir, str(tmp_path))
    assert_equals_sql(
        numbered.drop("line_no"), get_statement("entry_numbers"), awkward_dir
    )
    rows = read_in_file_order(tmp_path / "current")
    assert [row["line_no"] for row in rows] == list(range(1, len(rows) + 1))
    assert_in_document_order([row["doc_number"] for row in rows])
