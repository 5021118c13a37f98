"""Streaming ingestion of audit lines, raw export lines and vendor corrections."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, when

from grandlivre.operators.entries import drop_null_amount
from grandlivre.operators.layout import final_columns
from grandlivre.operators.lookups import Maps, vendor_number
from grandlivre.operators.profiles import CURRENT
from grandlivre.rulebook import RuleBook
from grandlivre.schemas import EXPORT_LINES
from grandlivre.sources.raw_export import (
    ACCEPTED,
    SKIPPED,
    accepted_lines,
    parse_lines,
    rejected_lines,
)
from grandlivre.streaming.jobs import StreamJob, append_to_table, upsert_to_table


def append_audit_lines(
    posted_df: DataFrame, maps: Maps, rules: RuleBook, folder: str
) -> StreamJob:
    """Append incoming posted lines to an audit table, using the batch job's transformations."""
    entries_df = CURRENT.entries(drop_null_amount(posted_df), maps, rules)
    return append_to_table(final_columns(entries_df), folder)


def ingest_export_lines(raw_df: DataFrame, folder: str) -> StreamJob:
    """Deduplicate raw export lines by ``line_id``, then validate and load them.

    Accepted and rejected lines are committed together, partitioned by outcome. The job's ``read``
    returns the accepted lines; use ``read_quarantine`` for the rejected ones.
    """
    outcome = col("outcome")
    parsed_df = (
        parse_lines(raw_df.dropDuplicates(["line_id"]))
        .filter(outcome != SKIPPED)
        .withColumn("raw_line", when(outcome != ACCEPTED, col("raw_line")))
    )
    job = append_to_table(parsed_df, folder, "outcome")
    return replace(job, read=lambda: accepted_lines(job.read()))


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines rejected by ``ingest_export_lines``, with their rejection reasons."""
    schema = EXPORT_LINES.schema.add("outcome", "string")
    return rejected_lines(spark.read.schema(schema).parquet(f"{folder}/table"))


def upsert_vendor_map(corrections_df: DataFrame, folder: str) -> StreamJob:
    """Upsert the row with the highest ``ord`` for each vendor, regardless of arrival order.

    Rows with a null vendor number are appended to a separate table in ``rows_without_key``.
    """
    has_key = col("vendor_no").isNotNull()
    latest_name = max_by("vendor_name", "ord")
    latest_df = (
        corrections_df.filter(has_key)
        .groupBy("vendor_no")
        .agg(
            F.max("ord").alias("ord"),
            latest_name.alias("vendor_name"),
            vendor_number(latest_name).alias("CompAuxNum"),
            count("*").alias("versions"),
        )
    )
    upsert_job = upsert_to_table(latest_df, folder, ["vendor_no"])
    null_key_job = append_to_table(
        corrections_df.filter(~has_key), f"{folder}/rows_without_key"
    )
    return replace(upsert_job, writers=[*upsert_job.writers, *null_key_job.writers])
