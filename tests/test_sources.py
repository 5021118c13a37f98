"""Tests for reading exports. All file contents, including corrupted ones, are synthetic."""

import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from grandlivre import schemas
from grandlivre.sources.books import Books
from grandlivre.sources.conversion import MissingColumnsError
from grandlivre.sources.delimited import read_delimited, write_delimited
from grandlivre.sources.tables import read_table
from tests.awkward_books import POSTED
from tests.helpers import make_df, line, collect_row_counts, values


def test_delimited_round_trip_preserves_values(spark, tmp_path):
    rng = random.Random(6)
    random_texts = [
        "".join(rng.choices('a ,"\\\r\n\t#\0', k=rng.randrange(6))) for _ in range(500)
    ]
    df = make_df(
        spark, POSTED + [line(text=text, assignment=text) for text in random_texts]
    )
    write_delimited(df, str(tmp_path / "gl.csv"), schemas.POSTED)
    assert collect_row_counts(
        read_table(spark, str(tmp_path / "gl.csv"), schemas.POSTED)
    ) == collect_row_counts(df)


def test_reads_files_with_different_column_orders_and_line_endings(spark, tmp_path):
    (tmp_path / "a [1].csv").write_bytes(
        b'\xef\xbb\xbf"G/L acct",Balance\r\n1.0,2.50\r\n'
    )
    (tmp_path / "b.csv").write_bytes(b'Note,Balance,G/L acct,note\n"x\ny",-3,4,\n,,,\n')
    (tmp_path / "empty.csv").write_bytes(b"")
    df = read_delimited(spark, str(tmp_path), schemas.OPENING_BALANCES)
    assert set(collect_row_counts(df)) == {(1, Decimal("2.50")), (4, -3), (None, None)}


def test_large_file_without_multiline_values_is_split_into_partitions(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "8k"})
    (tmp_path / "a.csv").write_text("G/L acct,Balance\r\n" + "1,2\r\n" * 5000)
    df = read_delimited(
        spark, str(tmp_path), schemas.OPENING_BALANCES, line_breaks=False
    )
    assert df.rdd.getNumPartitions() > 2
    assert collect_row_counts(df) == {(1, 2): 5000}


def test_large_partition_is_written_as_multiple_files(spark, tmp_path):
    df = spark.range(600_000, numPartitions=1).selectExpr(
        "id AS gl_account", "1 AS balance"
    )
    write_delimited(df, str(tmp_path / "balances"), schemas.OPENING_BALANCES)
    result_df = read_delimited(
        spark, str(tmp_path / "balances"), schemas.OPENING_BALANCES
    )
    assert len(result_df.inputFiles()) == 3
    assert result_df.count() == 600_000


def test_missing_column_error_names_file_and_column(spark, tmp_path):
    (tmp_path / "a.csv").write_text("G/L acct,Balance\n1,2\n")
    (tmp_path / "b.csv").write_text("G/L acct,Total\n1,2\n")
    with pytest.raises(MissingColumnsError, match=r"b\.csv lacks .*Balance"):
        read_delimited(spark, str(tmp_path), schemas.OPENING_BALANCES)


@pytest.mark.parametrize("amount", ["12 EUR", "1.005"])
def test_invalid_value_raises_instead_of_being_coerced(spark, tmp_path, amount):
    (tmp_path / "a.csv").write_text(f"G/L acct,Balance\n1,{amount}\n")
    with pytest.raises(
        PySparkException, match=f"'Balance' holds an invalid value: {amount}"
    ):
        read_delimited(spark, str(tmp_path), schemas.OPENING_BALANCES).collect()


def test_map_without_ordinals_is_ordered_by_file_and_row(spark, tmp_path):
    vendor_dir = tmp_path / "vendors.tsv"
    vendor_dir.mkdir()
    (vendor_dir / "1.txt").write_text("No\tName\n1\tAube\n2\tBrume\n2\tCime\n")
    (vendor_dir / "2.txt").write_text("Name\tNo\nDune\t1\n")
    assert dict(Books(spark, vendor_map=str(vendor_dir)).vendors.collect()) == {
        1: "Dune",
        2: "Cime",
    }


def test_reading_table_without_path_raises(spark):
    with pytest.raises(ValueError, match="gl_posted"):
        Books(spark).read(schemas.POSTED)
