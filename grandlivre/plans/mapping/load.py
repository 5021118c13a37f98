"""Load the mappings into lookup tables with one row per key."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, to_json

from grandlivre import schemas
from grandlivre.sinks.publishing import publish_table
from grandlivre.sources.books import Books
from grandlivre.workspace import output_folder


@dataclass(frozen=True)
class MapLayout:
    """A mapping's source table, key column and French label column."""

    table: schemas.Table
    key: str
    label: str


MAP_LAYOUTS = {
    "account": MapLayout(schemas.ACCOUNT_MAP, "account", "fr_label"),
    "header": MapLayout(schemas.HEADER_MAP, "doc_header", "label_fr"),
    "code": MapLayout(schemas.CODE_MAP, "journal_code", "label_fr"),
    "vendor": MapLayout(schemas.VENDOR_MAP, "vendor_no", "vendor_name"),
}


def deduplicate_map(df: DataFrame, key: str) -> DataFrame:
    """Return the last row per non-null key, with its source row count and a conflict flag."""
    value_cols = [name for name in df.columns if name not in (key, "ord")]
    return (
        df.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.max(struct("ord", *value_cols)).alias("last"),
            count("*").alias("source_rows"),
            (F.min(struct(*value_cols)) != F.max(struct(*value_cols))).alias(
                "conflicting"
            ),
        )
        .select(key, "last.*", "source_rows", "conflicting")
    )


def mapping_tables_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one lookup table per mapping, quarantine null-key rows, and return all written keys."""
    books = Books(spark, data_dir)
    folder = output_folder(spark, "mapping_tables_load", output_dir)
    summaries, null_key_dfs = [], []
    for name, layout in MAP_LAYOUTS.items():
        df = books.read(layout.table)
        map_name = lit(name).alias("map_name")
        row_json = to_json(struct("*")).alias("row")
        null_key_dfs.append(
            df.filter(col(layout.key).isNull()).select(map_name, "ord", row_json)
        )
        lookup = publish_table(
            deduplicate_map(df, layout.key), f"{folder}/{layout.table.name}"
        )
        summaries.append(
            lookup.select(
                map_name,
                col(layout.key).cast("string").alias("map_key"),
                "ord",
                col(layout.label).alias("label"),
                "fr_map" if "fr_map" in lookup.columns else lit(None).cast("long"),
                "source_rows",
                "conflicting",
            )
        )
    publish_table(reduce(DataFrame.union, null_key_dfs), f"{folder}/rows_without_key")
    return reduce(DataFrame.union, summaries)
