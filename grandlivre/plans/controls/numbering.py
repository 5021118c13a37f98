"""Checks on the sequence of document numbers in each journal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    datediff,
    struct,
    try_subtract,
    when,
)

from grandlivre.operators.entries import union_entries
from grandlivre.operators.ordering import preceding_maxima
from grandlivre.sources.books import Books

_DOCUMENT_KEY = ["doc_type", "doc_number"]


def find_number_gaps(posted: DataFrame, parked: DataFrame) -> DataFrame:
    """Find gaps in each journal's numbering and count the parked documents in each gap."""
    doc_numbers = (
        union_entries(posted.select(*_DOCUMENT_KEY), parked.select(*_DOCUMENT_KEY))
        .dropna()
        .groupBy(*_DOCUMENT_KEY)
        .agg(bool_or(col("source") == "posted").alias("is_posted"))
    )
    posted_number = when(col("is_posted"), col("doc_number"))

    # A gap's parked numbers and the posted number ending it share the same previous posted number.
    gaps = (
        preceding_maxima(
            doc_numbers, ["doc_type"], ["doc_number"], before=posted_number
        )
        .filter(~col("is_posted") | (col("doc_number") > col("before") + 1))
        .groupBy("doc_type", "before")
        .agg(
            F.max(posted_number).alias("after"),
            count_if(~col("is_posted")).alias("parked"),
        )
        .dropna()
    )
    gap_from = col("before") + 1
    gap_to = col("after") - 1
    missing_count = try_subtract("after", gap_from)
    return gaps.select(
        "doc_type",
        gap_from.alias("gap_from"),
        gap_to.alias("gap_to"),
        missing_count.alias("missing"),
        "parked",
        (missing_count - col("parked")).alias("unexplained"),
    )


def find_chronology_breaks(posted: DataFrame) -> DataFrame:
    """Find documents first entered before their predecessor in the journal's number sequence."""
    documents = (
        posted.dropna(subset=[*_DOCUMENT_KEY, "entry_date"])
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.min("entry_date").alias("entry_date"))
    )
    previous = struct("doc_number", "entry_date")
    return (
        preceding_maxima(documents, ["doc_type"], ["doc_number"], previous=previous)
        .select(
            *documents.columns,
            col("previous.doc_number").alias("previous_doc"),
            col("previous.entry_date").alias("previous_entry_date"),
            datediff("previous.entry_date", "entry_date").alias("days_back"),
        )
        .filter(col("days_back") > 0)
    )


def document_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in posted numbering, counting the numbers not explained by parked documents."""
    books = Books(spark, data_dir)
    return find_number_gaps(books.posted, books.parked)


def chronology_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report documents numbered out of validation order within their journal."""
    return find_chronology_breaks(Books(spark, data_dir).posted)
