"""Reports on how well the mapping tables cover the ledger."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    struct,
    upper,
    when,
)

from grandlivre.functions.amounts import sum_amounts
from grandlivre.operators.edit_distance import close_matches
from grandlivre.operators.joins import keyed_join
from grandlivre.operators.lookups import Maps, lookup_map
from grandlivre.sources.books import Books
from grandlivre.workspace import materialize


def measure_coverage(lines: DataFrame, maps: Maps) -> DataFrame:
    """Return the status, line count and turnover of every key that is mapped or in the ledger."""
    lookups = {
        "account": ("gl_account", maps.accounts.select("account", "fr_map")),
        "vendor": ("offset_acct", maps.vendors),
        "header": ("header_text", maps.headers),
        "code": ("doc_type", maps.codes),
    }
    key_cols = [
        col(column).cast("string").alias(name) for name, (column, _) in lookups.items()
    ]
    ledger_keys = lines.unpivot("amount", key_cols, "map_name", "map_key").dropna(
        subset="map_key"
    )
    mapped_key_dfs = [
        table.dropna().select(lit(name), table[0].cast("string"), lit(True))
        for name, (_, table) in lookups.items()
    ]
    mapped_keys = reduce(DataFrame.union, mapped_key_dfs).toDF(
        "map_name", "map_key", "in_map"
    )
    line_count = count_if(col("in_map").isNull())
    status = when(count("in_map") == 0, "unmapped").when(line_count > 0, "used")
    return (
        ledger_keys.unionByName(mapped_keys, allowMissingColumns=True)
        .groupBy("map_name", "map_key")
        .agg(
            status.otherwise("unused").alias("status"),
            line_count.alias("lines"),
            sum_amounts(F.abs("amount")).alias("turnover"),
        )
    )


def trace_label_origins(
    lines: DataFrame, headers: DataFrame, codes: DataFrame, vendors: DataFrame
) -> DataFrame:
    """Count lines per journal by the source of their journal label and entry label."""
    header_matched = col("by_header").isNotNull()
    code_matched = col("by_code").isNotNull()
    journal_origin = (
        when(header_matched & code_matched, "both_maps")
        .when(header_matched, "header_map")
        .when(code_matched, "code_map")
        .when(col("header_text").isNotNull(), "header")
        .when(col("doc_type").isNotNull(), "code")
        .otherwise("none")
    )
    entry_origin = (
        when(col("text").isNotNull(), "text")
        .when(col("vendor").isNotNull(), "vendor")
        .otherwise("number")
    )
    return (
        lookup_map(lines, "offset_acct", vendors, "vendor")
        .withColumn("journal", coalesce("header_text", "doc_type"))
        .transform(lookup_map, "journal", headers, "by_header")
        .withColumn("journal", coalesce("by_header", "journal"))
        .transform(lookup_map, "journal", codes, "by_code")
        .withColumns({"journal_origin": journal_origin, "entry_origin": entry_origin})
        .groupBy("doc_type", "journal_origin", "entry_origin")
        .agg(
            count("*").alias("lines"),
            count_if(col("reference").isNull()).alias("missing_references"),
        )
    )


def match_unmapped_headers(
    posted: DataFrame, headers: DataFrame, max_edits: int
) -> DataFrame:
    """Fuzzy-match each unmapped header to the nearest mapped header, ignoring case.

    The match columns are null if no mapped header is within ``max_edits``.
    """
    mapped = headers.dropna()
    unmapped = materialize(
        posted.dropna(subset="header_text")
        .groupBy("header_text")
        .agg(count("*").alias("lines"))
        .join(mapped, col("header_text") == col("doc_header"), "anti")
        .withColumn("text", upper("header_text"))
    )
    candidates = mapped.groupBy(upper("doc_header").alias("other")).agg(
        F.min("doc_header").alias("nearest_header"),
        min_by("label_fr", "doc_header").alias("label_fr"),
    )
    best_matches = (
        close_matches(
            unmapped.select("text").distinct(), candidates.select("other"), max_edits
        )
        .transform(keyed_join, candidates, "other")
        .groupBy("text")
        .agg(F.min(struct("distance", "nearest_header", "label_fr")).alias("best"))
    )
    return keyed_join(unmapped, best_matches, "text").select(
        "header_text", "lines", "best.nearest_header", "best.label_fr", "best.distance"
    )


def mapping_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the unmapped, used and unused keys for each mapping table."""
    books = Books(spark, data_dir)
    return measure_coverage(books.lines, books.maps)


def label_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labels by source: ledger text, mapping table or fallback."""
    books = Books(spark, data_dir)
    return trace_label_origins(books.lines, books.headers, books.codes, books.vendors)


def nearest_mapped_header(
    spark: SparkSession, data_dir: str, max_edits: int = 4
) -> DataFrame:
    """Suggest a journal name for each document header missing from the header mapping."""
    books = Books(spark, data_dir)
    return match_unmapped_headers(books.posted, books.headers, max_edits)
