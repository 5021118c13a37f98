"""Generate the audit file with the normally blank lettering and currency columns populated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from grandlivre.functions.dates import format_date
from grandlivre.operators.joins import keyed_join
from grandlivre.operators.layout import UNUSED_COLUMNS, fill_columns
from grandlivre.operators.lookups import Maps
from grandlivre.operators.profiles import CURRENT, Profile
from grandlivre.plans.controls.clearing import LETTERING_KEY, check_lettering
from grandlivre.rulebook import RuleBook
from grandlivre.sinks.audit_table import write_ledger
from grandlivre.sources.books import Books
from grandlivre.workspace import output_folder


def complete_entries(lines: DataFrame, maps: Maps, rules: RuleBook) -> DataFrame:
    """Build entries in document order, with foreign currency amounts and settled lettering."""
    settled = (
        check_lettering(lines)
        .filter("settled")
        .select(*LETTERING_KEY, "settled", "settled_on")
    )
    profile = Profile(CURRENT.name, _fill_all_columns, CURRENT.finish, CURRENT.columns)
    return profile.sorted_entries(
        keyed_join(lines, settled, LETTERING_KEY), maps, rules
    )


def _fill_all_columns(lines: DataFrame, maps: Maps) -> DataFrame:
    is_foreign_currency = col("doc_currency") != col("local_currency")
    optional_columns = {
        "EcritureLet": when(col("settled"), col("assignment")),
        "DateLet": format_date(col("settled_on")),
        "MontantDevise": when(is_foreign_currency, col("amount_doc").cast("string")),
        "ldevise": when(is_foreign_currency, col("doc_currency")),
    }
    return (
        fill_columns(lines, maps)
        .withColumns(optional_columns)
        .fillna("", UNUSED_COLUMNS)
    )


def audit_file_completed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the audit file with settled lettering codes and foreign currency amounts."""
    books = Books(spark, data_dir)
    entries = complete_entries(books.lines_with_currencies, books.maps, books.rules())
    return write_ledger(
        entries, output_folder(spark, "audit_file_completed", output_dir)
    )
