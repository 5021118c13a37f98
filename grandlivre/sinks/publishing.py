"""Publish complete outputs at a stable path: ``<folder>/current``.

Each run writes to a staging directory and renames it to ``current`` only on success, so a failed
rerun leaves the last good output in place. The previous version is archived in ``_earlier``.
Spark's readers skip names that begin with an underscore, so even a recursive read sees only the
current version. Concurrent writers to the same folder are not supported.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from grandlivre.sinks.folders import Folder

CURRENT = "current"
_PUBLISHED_MARKER = "_PUBLISHED"


def current_path(path: str) -> str:
    """Return the location of the latest output published under ``path``."""
    return f"{path.rstrip('/')}/{CURRENT}"


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path and promote it to ``current`` if the block succeeds."""
    folder = Folder(spark, path)
    timestamp = f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
    if folder.has(CURRENT) and not folder.has(f"{CURRENT}/{_PUBLISHED_MARKER}"):
        raise ValueError(
            f"{folder / CURRENT} is from no earlier run, so it is not replaced"
        )
    staging_dir = f"_unfinished-{timestamp}"
    yield folder / staging_dir
    folder.create(f"{staging_dir}/{_PUBLISHED_MARKER}")
    if folder.has(CURRENT):
        folder.rename(CURRENT, f"_earlier/{timestamp}")
    try:
        folder.rename(staging_dir, CURRENT)
    finally:
        if not folder.has(CURRENT) and folder.has(f"_earlier/{timestamp}"):
            folder.rename(f"_earlier/{timestamp}", CURRENT)


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Publish ``df`` as the current Parquet table at ``path`` and read it back."""
    with publishing(df.sparkSession, path) as staging_path:
        df.write.parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(current_path(path))


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the table that ``publish_table`` last wrote to ``path``."""
    if not Folder(spark, path).has(CURRENT):
        raise FileNotFoundError(f"Nothing has been published in {path}")
    return spark.read.parquet(current_path(path))
