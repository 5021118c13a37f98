"""Shared fixtures for the Spark session and the test datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from grandlivre.session import build_session
from grandlivre.sources.books import Books
from tests import awkward_books
from tests.helpers import write_books


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings, restoring them after the test."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_on_a_cluster(configure):
    """Disable partition coalescing and automatic broadcast joins to mimic cluster-scale plans."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit("Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, sample_dir) -> str:
    """Return a folder of the sample tables with hand-written edge-case rows appended."""
    return write_books(
        tmp_path_factory.mktemp("awkward"), sample_dir, **awkward_books.ROWS
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_books(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def books_of(spark, tmp_path_factory):
    """Return a ``Books`` factory that takes rows by table name; omitted tables are empty."""
    return lambda **rows: Books(
        spark, write_books(tmp_path_factory.mktemp("books"), **rows)
    )
