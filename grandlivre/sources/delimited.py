"""Read and write folders of delimited files, matching columns by header name."""

from __future__ import annotations

import csv
import re
import uuid
from collections import defaultdict
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id
from pyspark.sql.types import StructField, StructType

from grandlivre.schemas import POSITION, TEXT, Table
from grandlivre.session import lent_settings
from grandlivre.sources.conversion import (
    MAX_FILE_ROWS,
    convert,
    position_in_files,
    require_headings,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
MAX_WRITTEN_FILE_ROWS = 250_000

# Quotes are doubled and nothing is trimmed, as in RFC 4180.
LOSSLESS_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_ONE_TASK_PER_FILE = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}


def read_delimited(
    spark: SparkSession,
    path: str,
    table: Table,
    separator: str = ",",
    line_breaks: bool = True,
) -> DataFrame:
    """Read UTF-8 files with the table's schema, raising if any file lacks a required column.

    Files may differ in column order and contain extra columns. An unquoted empty field is read as
    null and a quoted one as an empty string. For a mapping table without an ``ord`` column, rows
    are numbered by file name and then by position in the file. Set ``line_breaks=False`` if there
    are no multiline fields, so that large files can be split across tasks.
    """
    files_by_header = _group_files_by_header(spark, path)
    all_files = sorted(file for files in files_by_header.values() for file in files)
    row_number = monotonically_increasing_id() % MAX_FILE_ROWS + 1
    position = position_in_files(all_files, col("_metadata.file_path"), row_number)
    dfs = []
    for header, files in files_by_header.items():
        header_names = next(
            csv.reader([header.removeprefix(BYTE_ORDER_MARK)], delimiter=separator)
        )
        require_headings(table, header_names, unquote(files[0]))
        line_separator = "\r\n" if header.endswith("\r") else "\n"
        paths = [_escape_glob_path(file) for file in files]
        multiline = line_breaks or POSITION in table.fields
        raw_df = read_cells(
            spark, paths, header_names, separator, line_separator, multiline
        )
        columns = [
            (
                convert(raw_df[header_names.index(field.heading)], field)
                if field.heading in header_names
                else (
                    position
                    if field == POSITION
                    else lit(None).cast(field.type).alias(field.name)
                )
            )
            for field in table.fields
        ]
        dfs.append(raw_df.select(*columns))
    return (
        reduce(DataFrame.union, dfs) if dfs else spark.createDataFrame([], table.schema)
    )


def read_cells(
    spark: SparkSession,
    paths: list[str],
    header_names: list[str],
    separator: str,
    line_separator: str,
    line_breaks: bool = True,
) -> DataFrame:
    """Read each file's data rows as strings. ``line_breaks`` allows multiline quoted fields."""
    positional_names = [f"cell_{index}" for index in range(len(header_names))]
    names = (
        header_names
        if len(set(map(str.lower, header_names))) == len(header_names)
        else positional_names
    )
    raw_df = spark.read.options(**LOSSLESS_CSV_OPTIONS).csv(
        paths,
        schema=StructType([StructField(name, TEXT) for name in names]),
        sep=separator,
        lineSep=line_separator,
        header=True,
        multiLine=line_breaks,
        mode="FAILFAST",
        # With the default value, the reader drops NUL characters from fields containing quotes.
        charToEscapeQuoteEscaping='"',
        # Use a random sentinel: the default would also convert quoted empty strings to null.
        nullValue=uuid.uuid4().hex,
    )
    return raw_df.toDF(*positional_names)


def write_delimited(
    df: DataFrame, path: str, table: Table, separator: str = ","
) -> None:
    """Write rows to a new folder with export headers, in the format ``read_delimited`` expects.

    Rows per file are capped because a multiline file is not splittable and is read by one task.
    """
    renamed_df = df.withColumnsRenamed(
        {field.name: field.heading for field in table.fields}
    )
    writer = renamed_df.write.options(
        **LOSSLESS_CSV_OPTIONS, maxRecordsPerFile=MAX_WRITTEN_FILE_ROWS
    )
    writer.csv(path, sep=separator, header=True, lineSep="\n")


def _group_files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Group file URIs by header line. Only the headers are collected to the driver."""
    with lent_settings(spark, _ONE_TASK_PER_FILE):
        lines_df = spark.read.text(path, lineSep="\n").select(
            "_metadata.file_path", "value"
        )
        headers = lines_df.filter(
            monotonically_increasing_id() % MAX_FILE_ROWS == 0
        ).collect()
    files_by_header = defaultdict(list)
    for file, header in sorted(headers):
        files_by_header[header].append(file)
    return files_by_header


def _escape_glob_path(uri: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))
