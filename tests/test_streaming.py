"""Tests for streaming job output after each micro-batch, across restarts and on batch replay."""

import os
import time
import uuid
from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from grandlivre import schemas
from grandlivre.streaming import loading, monitors
from grandlivre.streaming.catalog import STREAMS
from grandlivre.streaming.jobs import STATE_SETTINGS, upsert_to_table, read_file_stream
from tests.awkward_books import RAW_LINES
from tests.helpers import DEFAULT_DATE, line, to_arrow, collect_row_counts, values


class StreamInputFolder:
    """An input directory used as a streaming file source."""

    def __init__(self, spark, parent_dir, table=schemas.POSTED):
        self._folder = parent_dir / table.name
        self._table = table
        self._folder.mkdir()
        self.stream = read_file_stream(spark, str(self._folder), table)

    def receive(self, *rows, days_old=0):
        path = self._folder / f"{uuid.uuid4()}.parquet"
        pq.write_table(to_arrow(rows, self._table.schema), path)
        os.utime(path, (time.time() - days_old * 86_400,) * 2)


@pytest.fixture
def posted(spark, tmp_path):
    return StreamInputFolder(spark, tmp_path)


@pytest.fixture
def output(tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": "2"})
    return str(tmp_path / "output")


def run_and_collect(job):
    job.drain()
    return collect_row_counts(job.read())


def test_audit_lines_are_appended_once(posted, books_of, output):
    books = books_of(
        label_rules=[(1, "current", "EcritureLib", 1, "masked", "Rent", "Loyer é")]
    )
    job = loading.append_audit_lines(posted.stream, books.maps, books.rules(), output)
    for _ in range(2):
        posted.receive(line(text="Rent", posting_date=None), line(amount=None))
        job.drain()
    assert values(job.read(), "EcritureLib") == ["LOYER E"] * 2


@pytest.mark.parametrize(
    ("name", "debit"), [("audit_file", "Debit"), ("balance_monitor", "debit")]
)
def test_backdated_file_is_processed_once_across_restarts(
    posted, books_of, output, name, debit
):
    books = books_of()
    for days_old in (0, 365, 0):
        posted.receive(line(), days_old=days_old)
        job = STREAMS[name](lambda _: posted.stream, books, output)
        job.drain()
    assert sum(values(job.read(), debit)) == 30


def test_duplicate_export_lines_are_loaded_or_quarantined_once(spark, tmp_path, output):
    source = StreamInputFolder(spark, tmp_path, schemas.EXPORT_LINES)
    job = loading.ingest_export_lines(source.stream, output)
    initial_rows = [(1, "a.txt", RAW_LINES[0]), (2, "a.txt", "cut"), (3, "a.txt", "")]
    for batch in (
        initial_rows + initial_rows,
        [*initial_rows, (4, "b.txt", RAW_LINES[0])],
    ):
        source.receive(*batch)
        job.drain()
    assert collect_row_counts(job.read(), "line_id", "doc_number") == Counter(
        [(1, 81), (4, 81)]
    )
    assert loading.read_quarantine(spark, output).collect() == [
        (2, "a.txt", "cut", "field_count")
    ]


def test_older_vendor_row_never_overwrites_a_newer_one(spark, tmp_path, output):
    source = StreamInputFolder(spark, tmp_path, schemas.VENDOR_MAP)
    job = loading.upsert_vendor_map(source.stream, output)
    source.receive((5, 1, None), (2, 2, "Aube"), (3, None, "Brume"))
    job.drain()
    source.receive((1, 1, "Cime"), (4, 2, "Dune"))
    assert run_and_collect(job) == Counter(
        [(1, 5, None, None, 2), (2, 4, "Dune", "FDune", 2)]
    )
    assert values(spark.read.parquet(f"{output}/rows_without_key/table"), "ord") == [3]


def test_balance_monitor_warns_only_while_the_ledger_is_unbalanced(
    posted, output, caplog
):
    job = monitors.monitor_balance(posted.stream, output)
    posted.receive(line(entry_date=None), line(amount=None))
    assert run_and_collect(job) == Counter([(None, "GJ", 1, 10, 0, 10, False)])
    posted.receive(line(amount="-10.00", entry_date=None))
    assert run_and_collect(job) == Counter([(None, "GJ", 2, 10, 10, 0, True)])
    assert caplog.text.count("differ by") == 1


def test_alert_is_cleared_and_raised_again_while_the_job_runs(spark, posted, output):
    job = monitors.watch_unbalanced_documents(posted.stream, output)
    (query,) = job.start("100 milliseconds")
    try:
        for amount, expected in [
            ("4", [(1, 1, 4, DEFAULT_DATE)]),
            ("-4", []),
            ("-1", [(1, 3, -1, DEFAULT_DATE)]),
        ]:
            posted.receive(line(1, amount), line(None))
            query.processAllAvailable()
            assert job.read().collect() == expected
    finally:
        query.stop()
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)


def test_documents_without_alerts_are_not_written(posted, output):
    job = monitors.watch_unbalanced_documents(posted.stream, output)
    for doc_number in (1, 2):
        posted.receive(line(doc_number), line(doc_number, "-10.00"), line(9))
        job.drain()
    files = Path(output, "table").rglob("*.parquet")
    assert [
        key for file in files for key in pq.ParquetFile(file).read()[0].to_pylist()
    ] == [9, 9]


def test_parked_status_is_updated_regardless_of_arrival_order(
    spark, posted, tmp_path, output
):
    parked = StreamInputFolder(spark, tmp_path, schemas.PARKED)
    job = monitors.watch_parked_documents(posted.stream, parked.stream, output)
    posted.receive(line(None, entry_date=date(2019, 3, 10)), line(9))
    parked.receive(line(1))
    assert run_and_collect(job) == Counter([(1, "open", 1, 0, None)])
    posted.receive(line(1, entry_date=None))
    parked.receive(line(None))
    assert run_and_collect(job) == Counter(
        [(1, "posted", 1, 1, None), (None, "posted", 1, 1, -5)]
    )


def test_unmapped_accounts_are_reported_with_their_reason(posted, books_of, output):
    accounts_df = books_of(
        account_map=[(1, 1, 61, "A"), (2, 2, 62, "B"), (3, 2, None, "B")]
    ).accounts
    job = monitors.watch_unmapped_accounts(posted.stream, accounts_df, output)
    posted.receive(
        *[line(amount="-2.00", gl_account=account) for account in (1, 2, 3, 3, None)]
    )
    assert run_and_collect(job) == Counter(
        [
            (2, "no_prefix", 1, 2, DEFAULT_DATE, DEFAULT_DATE),
            (3, "absent", 2, 4, DEFAULT_DATE, DEFAULT_DATE),
        ]
    )


def test_upsert_is_idempotent_when_batch_fails_after_merge(posted, output):
    def fail_after_batch(_):
        raise OSError("stopped")

    counts_df = posted.stream.groupBy("doc_number").count()
    posted.receive(line(1))
    with pytest.raises(StreamingQueryException, match="stopped"):
        upsert_to_table(
            counts_df, output, ["doc_number"], after_batch=fail_after_batch
        ).drain()
    posted.receive(line(1), line(2))
    assert run_and_collect(
        upsert_to_table(counts_df, output, ["doc_number"])
    ) == Counter([(1, 2), (2, 1)])
