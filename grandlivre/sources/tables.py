"""Read an input table with its declared schema from any supported file format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grandlivre.schemas import Table
from grandlivre.sources.conversion import require_columns
from grandlivre.sources.delimited import read_delimited


def read_parquet(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read Parquet and conform it to the table's schema, raising if a required column is missing.

    By default, Spark infers the schema of the whole folder from a single file.
    """
    df = spark.read.parquet(path)
    require_columns(
        [field.name for field in table.fields if field.required], df.columns, path
    )
    return df.to(table.schema)


def infer_separator(path: str) -> str | None:
    """Return the field separator for a .csv or .tsv path, or None for any other extension."""
    name = path.rstrip("/").lower()
    return "," if name.endswith(".csv") else "\t" if name.endswith(".tsv") else None


def read_table(
    spark: SparkSession, path: str, table: Table, line_breaks: bool = True
) -> DataFrame:
    """Read a file or folder as CSV or TSV based on its extension, defaulting to Parquet."""
    if separator := infer_separator(path):
        return read_delimited(spark, path, table, separator, line_breaks)
    return read_parquet(spark, path, table)
