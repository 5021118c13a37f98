"""Translation and cleaning of the three free-text labels of audit entries.

Every step is a row-level transformation, except for lookups in the journal code mapping.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lit,
    replace,
    transform,
    upper,
    when,
)

from grandlivre.functions import text
from grandlivre.functions.dates import format_date
from grandlivre.functions.rewrite import rewrite
from grandlivre.operators.layout import abs_credit
from grandlivre.operators.lookups import lookup_replace
from grandlivre.rulebook import Phase, RuleBook
from grandlivre.schemas import AUDIT_TEXTS, LABELS

# Prefixes that identify an entry label as a code, and the replacement labels.
DOCUMENT_CODE_PREFIX = "5"
PROCUREMENT_PREFIXES = ("MB", "MK")
PROCUREMENT_LABEL = "FACTURE COUPA"
DEPRECIATION_PREFIX = "AF"
DEPRECIATION_LABEL = "DEPRECIATION DE"

# A phrase that word-level rules only partially translate, and its full French translation.
HALF_TRANSLATED_MEALS = "WORKING REPAS"
TRANSLATED_MEALS = "REPAS DE TRAVAIL"


def change_labels(
    entries: DataFrame,
    change: Callable[[Column], Column],
    columns: Sequence[str] = LABELS,
) -> DataFrame:
    """Apply a text function to each of the columns."""
    return entries.withColumns({name: change(col(name)) for name in columns})


def rewrite_phase(entries: DataFrame, rules: RuleBook, phase: Phase) -> DataFrame:
    """Apply each label column's rewrite rules for the given phase."""
    return entries.withColumns(
        {name: rewrite(col(name), rules.of(name, phase)) for name in LABELS}
    )


def upper_labels(entries: DataFrame, columns: Sequence[str] = LABELS) -> DataFrame:
    """Upper-case labels using full Unicode case mapping, so that ß becomes SS."""
    return change_labels(entries, upper, columns)


def journal_label_numeric(entries: DataFrame, codes: DataFrame) -> DataFrame:
    """Replace numeric journal labels with the journal code, then map all codes to their labels."""
    label = col("JournalLib")
    new_label = when(text.is_numeric_label(label), col("JournalCode")).otherwise(label)
    return lookup_replace(
        entries.withColumn("JournalLib", new_label), "JournalLib", codes
    )


def piece_ref_fallback(entries: DataFrame) -> DataFrame:
    """Fill null voucher references with the journal label and voucher date."""
    fallback = text.concat_null_as_empty(
        col("JournalLib"), lit(" "), format_date(col("PieceDate"))
    )
    return entries.withColumn("PieceRef", coalesce("PieceRef", fallback))


def entry_label_numeric(entries: DataFrame) -> DataFrame:
    """Replace numeric entry labels with the journal label and document number."""
    fallback = text.concat_null_as_empty(col("JournalLib"), col("EcritureNum"))
    return _relabel(entries, text.is_numeric_label(col("EcritureLib")), fallback)


def working_meals(label: Column) -> Column:
    """Finish the translation of working meals."""
    return replace(label, lit(HALF_TRANSLATED_MEALS), lit(TRANSLATED_MEALS))


def entry_label_prefix(entries: DataFrame) -> DataFrame:
    """Put wording in place of procurement and depreciation codes, and repair working meals."""
    label = col("EcritureLib")
    depreciation_label = text.concat_null_as_empty(
        lit(DEPRECIATION_LABEL), col("CompteLib")
    )
    return entries.withColumn(
        "EcritureLib",
        when(text.starts_with(label, *PROCUREMENT_PREFIXES), PROCUREMENT_LABEL)
        .when(text.starts_with(label, DEPRECIATION_PREFIX), depreciation_label)
        .otherwise(working_meals(label)),
    )


def translate(entries: DataFrame, rules: RuleBook, codes: DataFrame) -> DataFrame:
    """Translate the labels into upper-case French, and make credits absolute."""
    label = col("EcritureLib")
    is_code = text.is_numeric_label(label) | text.starts_with(
        label, DOCUMENT_CODE_PREFIX
    )
    return (
        _translate_wording(entries, rules, codes)
        .transform(upper_labels)
        .transform(_relabel, is_code, col("JournalLib"))
        .withColumn(
            "EcritureLib", text.strip_leading_symbols(text.strip_leading_digits(label))
        )
        .transform(rewrite_phase, rules, Phase.POLISH)
        .transform(abs_credit)
    )


def translate_legacy(
    entries: DataFrame, rules: RuleBook, codes: DataFrame
) -> DataFrame:
    """Translate the labels, upper-casing only the entry label, and make credits absolute."""
    translated = _translate_wording(entries, rules, codes)
    return abs_credit(upper_labels(translated, ["EcritureLib"]))


def clean_entry_labels(entries: DataFrame, codes: DataFrame) -> DataFrame:
    """Restrict upper-case labels to permitted characters, and replace any that are still codes."""
    is_numeric = text.is_numeric_label(col("EcritureLib"))
    return (
        change_labels(entries, text.whole_cell_ampersand, AUDIT_TEXTS)
        .transform(_keep_permitted_characters)
        .transform(entry_label_prefix)
        .transform(change_labels, text.strip_leading_blanks)
        .transform(journal_label_numeric, codes)
        .transform(_relabel, is_numeric, col("JournalLib"))
        .withColumn("PieceRef", coalesce("PieceRef", "JournalLib"))
        .transform(upper_labels)
    )


def _translate_wording(
    entries: DataFrame, rules: RuleBook, codes: DataFrame
) -> DataFrame:
    return (
        rewrite_phase(entries, rules, Phase.MAIN)
        .transform(change_labels, text.strip_null_tokens)
        .transform(journal_label_numeric, codes)
        .transform(rewrite_phase, rules, Phase.REPAIRS)
        .transform(piece_ref_fallback)
        .transform(entry_label_numeric)
    )


def _keep_permitted_characters(entries: DataFrame) -> DataFrame:
    def clean_label(label: Column) -> Column:
        # Replace leading digits with a space so the remaining text is not mistaken for a code.
        return text.keep_basic_chars(
            text.strip_leading_digits(text.fold_accents(label), " ")
        )

    # The higher-order function also splits whole-stage codegen here. As a single generated method,
    # translation and cleaning would exceed the JVM's 8,000-byte limit for JIT compilation.
    cleaned = entries.withColumn("_reduced", transform(array(*LABELS), clean_label))
    label_cols = {name: get("_reduced", i) for i, name in enumerate(LABELS)}
    return cleaned.withColumns(label_cols).drop("_reduced")


def _relabel(entries: DataFrame, condition: Column, label: Column) -> DataFrame:
    new_label = when(condition, label).otherwise(col("EcritureLib"))
    return entries.withColumn("EcritureLib", new_label)
