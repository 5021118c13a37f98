"""Checks on the consistency, timing and history of posted documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    last_day,
    min_by,
    struct,
    when,
    xxhash64,
)

from grandlivre.functions.dates import format_year_month, month_start
from grandlivre.operators.graphs import resolve_roots
from grandlivre.operators.joins import keyed_join, split_by_match
from grandlivre.schemas import POSTED_WITH_CURRENCIES, TOTAL
from grandlivre.sources.books import Books

HEADER_FIELDS = (
    "doc_type",
    "header_text",
    "reference",
    "posting_date",
    "document_date",
    "entry_date",
)


def find_header_conflicts(posted: DataFrame) -> DataFrame:
    """Find each document's conflicting header fields and the most frequent value of each."""
    headers = (
        posted.dropna(subset="doc_number").groupBy("doc_number", *HEADER_FIELDS).count()
    )
    has_conflict = F.sum("count") > F.max("count")
    conflicts = (
        headers.groupBy("doc_number")
        .agg(has_conflict.alias("several"))
        .filter("several")
    )
    string_columns = [col(name).cast("string").alias(name) for name in HEADER_FIELDS]
    value = col("value")
    return (
        keyed_join(headers, conflicts, "doc_number", "semi")
        .unpivot(["doc_number", "count"], string_columns, "field_name", "value")
        .groupBy("doc_number", "field_name", "value")
        .agg(F.sum("count").alias("lines"))
        .groupBy("doc_number", "field_name")
        .agg(
            F.count("*").alias("value_count"),
            min_by(value, struct(-col("lines"), value.isNull(), value)).alias(
                "usual_value"
            ),
            (F.sum("lines") - F.max("lines")).alias("other_lines"),
        )
        .filter(col("value_count") > 1)
    )


def find_duplicate_rows(posted: DataFrame) -> DataFrame:
    """Find groups of exact duplicate rows and the excess amount that the duplicates add.

    Only hashes are counted over the full ledger. Rows sharing a hash are then compared in full.
    """
    count = col("count")
    hashed = posted.withColumn("_hash", xxhash64(*posted.columns))
    candidates, _ = split_by_match(
        hashed, hashed.groupBy("_hash").count().filter(count > 1), "_hash"
    )
    return (
        candidates.groupBy(*posted.columns)
        .count()
        .filter(count > 1)
        .select(
            "doc_number",
            "posting_date",
            "gl_account",
            "text",
            "amount",
            count.alias("copies"),
            (col("amount") * (count - 1)).cast(TOTAL).alias("excess_amount"),
        )
    )


def compute_entry_lags(posted: DataFrame) -> DataFrame:
    """Summarize posting-to-entry lag in days per journal and month, using the lower median."""
    lag, line_count = col("lag"), col("lines")
    histogram = (
        posted.dropna(subset=["posting_date", "entry_date"])
        .groupBy(
            "doc_type",
            month_start("posting_date").alias("month"),
            datediff("entry_date", "posting_date").alias("lag"),
        )
        .agg(
            F.count("*").alias("lines"),
            count_if(col("entry_date") > last_day("posting_date")).alias("later"),
        )
    )

    # Window partitions have one row per distinct lag, so the date range bounds their size.
    window = Window.partitionBy("doc_type", "month")
    reaches_median = F.sum(line_count).over(window.orderBy(lag)) * 2 >= F.sum(
        line_count
    ).over(window)
    return (
        histogram.withColumn("past_middle", reaches_median)
        .groupBy("doc_type", "month")
        .agg(
            F.sum(line_count).alias("lines"),
            F.sum("later").alias("later_month_lines"),
            F.sum(when(lag < 0, line_count).otherwise(0)).alias("early_lines"),
            F.min(when(col("past_middle"), lag)).alias("median_lag"),
            F.max(lag).alias("max_lag"),
        )
        .withColumn("month", format_year_month("month"))
    )


def trace_corrections(posted: DataFrame) -> DataFrame:
    """Trace each document to its root, taking the lowest other document it references as parent."""
    numbered_lines = posted.dropna(subset="doc_number")
    is_numeric = col("reference").rlike(r"\A(0|-?[1-9][0-9]{0,18})\z")
    references = (
        numbered_lines.filter(is_numeric)
        .select("doc_number", col("reference").try_cast("long").alias("cited"))
        .filter(col("cited") != col("doc_number"))
        .distinct()
    )
    documents = numbered_lines.select(col("doc_number").alias("cited")).distinct()
    edges = (
        keyed_join(references, documents, "cited", "semi")
        .groupBy(col("doc_number").alias("node"))
        .agg(F.min("cited").alias("parent"))
    )
    return resolve_roots(edges).select(
        col("node").alias("doc_number"),
        col("parent").alias("parent_doc"),
        col("root").alias("root_doc"),
        col("depth").cast("int"),
        col("root").isNull().alias("looped"),
    )


def document_header_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report documents whose header fields are inconsistent across lines."""
    return find_header_conflicts(Books(spark, data_dir).posted)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate lines in the export, which inflate the audit file."""
    return find_duplicate_rows(Books(spark, data_dir).read(POSTED_WITH_CURRENCIES))


def late_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag from accounting date to validation, by journal and month."""
    return compute_entry_lags(Books(spark, data_dir).posted)


def correction_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each reversal or correction back to the root document of its chain."""
    return trace_corrections(Books(spark, data_dir).posted)
