"""Tests that publishing exposes only complete outputs, archives old ones and deletes nothing."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error
from grandlivre.sinks.publishing import publish_table, read_published
from tests.helpers import read_in_file_order, collect_row_counts, values


def test_failed_rerun_preserves_published_table_and_unrelated_files(spark, tmp_path):
    path = str(tmp_path)
    notes_file = tmp_path / "notes.txt"
    notes_file.write_text("keep")
    publish_table(spark.range(1), path)
    with pytest.raises(PySparkException, match="disk gone"):
        publish_table(
            spark.range(1).select(raise_error("disk gone").cast("long")), path
        )
    assert values(read_published(spark, path), "id") == [0]

    publish_table(spark.range(5, 6), path)
    assert values(read_published(spark, path), "id") == [5]
    (archived_dir,) = (tmp_path / "_earlier").iterdir()
    assert read_in_file_order(archived_dir) == [{"id": 0}]
    assert notes_file.read_text() == "keep"


def test_unmanaged_current_directory_is_not_replaced(spark, tmp_path):
    (tmp_path / "current").mkdir()
    with pytest.raises(ValueError, match="not replaced"):
        publish_table(spark.range(1), str(tmp_path))


def test_reading_unpublished_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_published(spark, str(tmp_path))
