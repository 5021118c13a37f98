"""Helpers that control the parallelism and re-evaluation of expensive row-level computations."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode_outer,
    lit,
    struct,
    to_json,
    xxhash64,
)

from grandlivre.session import lent_settings


def ensure_parallelism(rows: DataFrame, scan: DataFrame | None = None) -> DataFrame:
    """Repartition ``rows`` if the input has too few partitions to use all cores.

    ``scan`` is the plain file scan that supplies most of the rows, and defaults to ``rows``.
    An input with at least as many partitions as cores is returned unchanged, without a shuffle.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = (rows if scan is None else scan).rdd.getNumPartitions()
    return rows.repartition(num_cores) if num_partitions < num_cores else rows


def computed_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that downstream filters do not re-evaluate it.

    Predicate pushdown would copy the expression into the filter; a generator prevents that.
    """
    return rows.withColumn(name, explode_outer(array(value)))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for multiple writes within the context. Lost partitions are recomputed."""
    coalesce_settings = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with lent_settings(rows.sparkSession, coalesce_settings):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def fingerprint(*tables: DataFrame) -> str:
    """Return the tables' row count and checksum as a string, ignoring row order and file layout."""
    row_json = to_json(struct("*"))
    hashes = [
        table.select(xxhash64(lit(i), row_json)) for i, table in enumerate(tables)
    ]
    all_hashes = reduce(DataFrame.union, hashes).toDF("hash")
    count, checksum = all_hashes.agg(
        F.count("*"), F.sum(col("hash").cast("decimal(38)"))
    ).first()
    return f"{count} rows hashing to {checksum}"
