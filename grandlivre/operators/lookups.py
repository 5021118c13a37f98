"""Populate audit columns from manually maintained lookup tables. Lookups preserve the row count."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, concat, lit, max_by

from grandlivre.operators.joins import (
    fit_in_broadcast,
    left_join_salting_nulls,
    keyed_join,
    split_by_match,
)

UNMAPPED_PREFIX = "<NA>"
VENDOR_PREFIX = "F"


@dataclass(frozen=True)
class Maps:
    """The four lookup tables, each reduced to one row per key by ``deduplicate_by_key``."""

    accounts: DataFrame
    headers: DataFrame
    codes: DataFrame
    vendors: DataFrame
    unmapped_prefix: str | None = UNMAPPED_PREFIX


def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Keep the row with the highest ``ord`` per non-null key, even if its values are null."""
    value_columns = [name for name in rows.columns if name not in (key, "ord")]
    latest_values = [max_by(name, "ord").alias(name) for name in value_columns]
    return rows.filter(col(key).isNotNull()).groupBy(key).agg(*latest_values)


def lookup_map(rows: DataFrame, column: str, table: DataFrame, into: str) -> DataFrame:
    """Look up ``column`` in a (key, value) table and set ``into``, or null if unmatched."""
    joined = keyed_join(rows, table.toDF(column, "_mapped"), column)
    return joined.withColumn(into, col("_mapped")).drop("_mapped")


def lookup_replace(rows: DataFrame, column: str, table: DataFrame) -> DataFrame:
    """Map ``column`` through a (key, value) table once, leaving unmatched values unchanged."""
    joined = keyed_join(rows, table.toDF(column, "_mapped"), column)
    return joined.withColumn(column, coalesce("_mapped", column)).drop("_mapped")


def statutory_prefix(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the French chart of accounts ``prefix`` for ``gl_account``, or ``UNMAPPED_PREFIX``."""
    prefixes = accounts.select("account", col("fr_map").cast("string"))
    return lookup_map(rows, "gl_account", prefixes, "prefix").fillna(
        {"prefix": UNMAPPED_PREFIX}
    )


def account_columns(
    rows: DataFrame, accounts: DataFrame, unmapped_prefix: str | None = UNMAPPED_PREFIX
) -> DataFrame:
    """Set ``CompteNum`` (statutory prefix + account) and ``CompteLib`` (name, else account).

    An account without a prefix gets ``unmapped_prefix``, so the missing mapping is visible in the
    output. If ``unmapped_prefix`` is ``None``, its ``CompteNum`` is null.
    """
    account = col("gl_account").cast("string")
    prefix = coalesce(col("fr_map").cast("string"), lit(unmapped_prefix))
    return (
        keyed_join(
            rows, accounts.withColumnRenamed("account", "gl_account"), "gl_account"
        )
        .withColumns(
            {
                "CompteNum": concat(prefix, account),
                "CompteLib": coalesce("fr_label", account),
            }
        )
        .drop("fr_map", "fr_label")
    )


def vendor_number(name: Column) -> Column:
    """Derive a vendor's auxiliary account number from its name. A null name returns null."""
    return concat(lit(VENDOR_PREFIX), name)


def vendor_columns(rows: DataFrame, vendors: DataFrame) -> DataFrame:
    """Set ``CompAuxLib`` to the offsetting vendor's name and derive ``CompAuxNum`` from it."""
    lookup = vendors.toDF("offset_acct", "CompAuxLib")
    salt_columns = [name for name in ("doc_number", "amount") if name in rows.columns]
    joined = left_join_salting_nulls(
        rows.drop("CompAuxLib"), lookup, "offset_acct", scatter_by=salt_columns
    )
    return joined.withColumn("CompAuxNum", vendor_number(col("CompAuxLib")))


def with_vendor_columns_adaptive(rows: DataFrame, vendors: DataFrame) -> DataFrame:
    """Like ``vendor_columns``, but choose a join strategy that minimizes shuffling of wide rows.

    The vendor table is broadcast if it fits. Otherwise, only rows that may match it are shuffled.
    """
    if rows.isStreaming:
        return vendor_columns(rows, vendors)
    if fit_in_broadcast(vendors):
        return vendor_columns(rows, broadcast(vendors))
    join_key = col("offset_acct").cast("long")
    candidates, unmatched = split_by_match(
        rows, vendors.toDF("offset_acct", "name"), join_key
    )
    return vendor_columns(candidates, vendors).union(
        vendor_columns(unmatched, vendors.limit(0))
    )


def journal_label(rows: DataFrame, headers: DataFrame, codes: DataFrame) -> DataFrame:
    """Set ``JournalLib`` to the header, else document type, then apply header and code lookups."""
    return (
        rows.withColumn("JournalLib", coalesce("header_text", "doc_type"))
        .transform(lookup_replace, "JournalLib", headers)
        .transform(lookup_replace, "JournalLib", codes)
    )
