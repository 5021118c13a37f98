"""Vendor entity resolution and detection of auxiliary number collisions in the audit file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    min_by,
    nullif,
    regexp_replace,
    size,
    sort_array,
    struct,
    upper,
)

from grandlivre.functions.amounts import sum_amounts
from grandlivre.operators.edit_distance import close_pairs
from grandlivre.operators.graphs import connected_components
from grandlivre.operators.joins import keyed_join, tiled_join, with_group_aggregates
from grandlivre.operators.lookups import vendor_columns
from grandlivre.sources.books import Books
from grandlivre.workspace import materialize

MAX_NAME_EDIT_DISTANCE = 2


def find_number_collisions(lines: DataFrame, vendors: DataFrame) -> DataFrame:
    """Find auxiliary numbers shared by identically named vendors that have ledger lines."""
    vendor_totals = lines.groupBy("offset_acct").agg(
        count("*").alias("lines"), F.sum(F.abs("amount")).alias("turnover")
    )
    return (
        vendor_columns(vendor_totals, vendors)
        .dropna(subset="CompAuxNum")
        .groupBy("CompAuxNum")
        .agg(
            sort_array(collect_list("offset_acct")).alias("vendor_numbers"),
            F.sum("lines").alias("lines"),
            sum_amounts("turnover").alias("turnover"),
        )
        .filter(size("vendor_numbers") > 1)
    )


def find_similar_name_pairs(
    vendors: DataFrame, max_edits: int = MAX_NAME_EDIT_DISTANCE
) -> DataFrame:
    """Find all vendor pairs whose normalized names are within an edit distance of ``max_edits``."""
    normalized = materialize(_with_normalized_name(vendors).dropna(subset="reduced"))
    names = normalized.select("reduced").distinct()
    self_pairs = names.select("reduced", "reduced", lit(0))
    name_pairs = (
        close_pairs(names, max_edits)
        .union(self_pairs)
        .toDF("reduced", "other", "distance")
    )

    vendor = struct("vendor_no", "vendor_name")
    left_df = keyed_join(
        normalized.select("reduced", vendor.alias("one")), name_pairs, "reduced"
    )
    right_df = normalized.select(col("reduced").alias("other"), vendor.alias("two"))
    vendor_a = least("one", "two")
    vendor_b = greatest("one", "two")
    return (
        tiled_join(materialize(left_df), right_df, ["other"])
        .filter((col("distance") > 0) | (col("one") < col("two")))
        .select(
            vendor_a.vendor_no.alias("vendor_a"),
            vendor_b.vendor_no.alias("vendor_b"),
            vendor_a.vendor_name.alias("name_a"),
            vendor_b.vendor_name.alias("name_b"),
            "distance",
        )
    )


def cluster_vendors(
    vendors: DataFrame, max_edits: int = MAX_NAME_EDIT_DISTANCE
) -> DataFrame:
    """Cluster vendors by name similarity, naming each cluster after its lowest-numbered vendor.

    Each distinct normalized name is one graph node, so vendors that share a name are never paired.
    """
    normalized = _with_normalized_name(vendors)
    nodes = materialize(
        normalized.dropna(subset="reduced")
        .groupBy("reduced")
        .agg(F.min("vendor_no").alias("node"))
    )
    edges = (
        close_pairs(nodes.select("reduced"), max_edits)
        .transform(keyed_join, nodes.toDF("text", "one"), "text")
        .transform(keyed_join, nodes.toDF("other", "two"), "other")
        .select("one", "two")
    )
    clustered_names = keyed_join(nodes, connected_components(edges), "node")
    members = keyed_join(normalized, clustered_names, "reduced").select(
        "vendor_no",
        "vendor_name",
        coalesce("component", "node", "vendor_no").alias("cluster_id"),
    )
    return with_group_aggregates(
        members,
        ["cluster_id"],
        min_by("vendor_name", "vendor_no").alias("cluster_name"),
        count("*").alias("cluster_size"),
        salt_by="vendor_no",
    ).select("vendor_no", "cluster_id", "cluster_name", "cluster_size")


def _with_normalized_name(vendors: DataFrame) -> DataFrame:
    """Add ``reduced``: the name's alphanumeric characters in uppercase, or null if it has none."""
    normalized_name = regexp_replace(upper("vendor_name"), r"[^\p{L}\p{N}]+", "")
    return vendors.withColumn("reduced", nullif(normalized_name, lit("")))


def auxiliary_number_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report distinct vendors the audit file merges because it derives their number from the name."""
    books = Books(spark, data_dir)
    return find_number_collisions(books.lines, books.vendors)


def similar_vendor_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report vendor pairs whose names differ only by case, punctuation or a typo."""
    return find_similar_name_pairs(Books(spark, data_dir).vendors)


def vendor_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vendor number to a cluster representing one company, with a canonical name."""
    return cluster_vendors(Books(spark, data_dir).vendors)
