"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from grandlivre import schemas

TABLES = (
    schemas.POSTED_WITH_CURRENCIES,
    schemas.PARKED_WITH_CURRENCIES,
    schemas.OPENING_BALANCES,
    schemas.EXPORT_LINES,
    schemas.ACCOUNT_MAP,
    schemas.HEADER_MAP,
    schemas.CODE_MAP,
    schemas.VENDOR_MAP,
    schemas.LABEL_RULES,
    schemas.FREE_TEXTS,
)
DEFAULT_DATE = date(2019, 3, 15)


def line(doc_number=1, amount="10.00", **values) -> dict:
    """Build a ledger line, using defaults for unspecified fields."""
    return {
        "doc_number": doc_number,
        "amount": None if amount is None else Decimal(amount),
        "doc_type": "GJ",
        "posting_date": DEFAULT_DATE,
        "document_date": DEFAULT_DATE,
        "entry_date": DEFAULT_DATE,
        "gl_account": 600,
        "text": "Loyer",
        **values,
    }


def to_arrow(rows, schema: StructType) -> pa.Table:
    """Convert dicts or tuples to an Arrow table with the given schema."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows, schema: StructType | str = schemas.POSTED.schema
) -> DataFrame:
    """Create a DataFrame from dicts or tuples, using the posted ledger schema by default."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow(rows, struct))


def write_books(folder: Path, base_dir: str | None = None, **rows) -> str:
    """Write all input tables to ``folder``, with ``rows`` appended to any ``base_dir`` data."""
    for table in TABLES:
        filename = f"{table.name}.parquet"
        data = to_arrow(rows.get(table.name, []), table.schema)
        if base_dir is not None:
            base_data = pq.read_table(Path(base_dir) / filename, columns=table.columns)
            data = pa.concat_tables([base_data.cast(data.schema), data])
        pq.write_table(data, folder / filename)
    return str(folder)


def collect_row_counts(rows: DataFrame, *columns: str) -> Counter:
    """Collect rows into a Counter of tuples, optionally selecting only ``columns``."""
    return Counter(map(tuple, rows.select(*columns or ["*"]).collect()))


def values(rows: DataFrame, column: str) -> list:
    """Collect one column into a list, preserving row order."""
    return [row[0] for row in rows.select(column).collect()]


def read_in_file_order(folder: str) -> list[dict]:
    """Read the rows of a Parquet folder in file name order."""
    files = sorted(Path(folder).glob("*.parquet"))
    return [row for file in files for row in pq.read_table(file).to_pylist()]


def get_final_plan(rows: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``folder``."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{folder}/{table.name}.parquet").create_view(
                table.name
            )
        return connection.sql(sql).to_arrow_table()


def assert_equals_sql(result_df: DataFrame, sql: str, folder: str) -> None:
    """Assert that column names and rows match the SQL result, with a tolerance for floats."""
    actual = result_df.toArrow()
    expected = run_sql(sql, folder)
    assert actual.column_names == expected.column_names
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]

    def sort_rows(table: pa.Table) -> list[dict]:
        return sorted(
            table.to_pylist(),
            key=lambda row: [(row[c] is None, row[c]) for c in exact_cols + float_cols],
        )

    expected_rows = [
        {
            **row,
            **{
                name: pytest.approx(row[name], rel=1e-9)
                for name in float_cols
                if row[name]
            },
        }
        for row in sort_rows(expected)
    ]
    assert actual.num_rows == len(expected_rows)
    for actual_row, expected_row in zip(sort_rows(actual), expected_rows):
        assert actual_row == expected_row
