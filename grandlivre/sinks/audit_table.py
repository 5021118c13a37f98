"""Read and write the audit file as a Parquet table with dates formatted as yyyyMMdd."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from grandlivre.functions.dates import format_date, parse_audit_date
from grandlivre.schemas import AUDIT_DATES
from grandlivre.sinks.publishing import publish_table, read_published


def write_ledger(entries: DataFrame, path: str) -> DataFrame:
    """Publish entries in their current order and read them back with typed dates."""
    formatted = entries.withColumns(
        {name: format_date(col(name)) for name in AUDIT_DATES}
    )
    return _with_typed_dates(publish_table(formatted, path))


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read the entries that ``write_ledger`` last wrote to ``path``, with typed dates."""
    return _with_typed_dates(read_published(spark, path))


def _with_typed_dates(df: DataFrame) -> DataFrame:
    return df.withColumns({name: parse_audit_date(col(name)) for name in AUDIT_DATES})
