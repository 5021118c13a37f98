"""Shared helpers for extracting, counting and rewriting a ledger's distinct labels."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, when

from grandlivre.functions.rewrite import Rule
from grandlivre.rulebook import Phase, RuleBook
from grandlivre.schemas import LABEL_SOURCES, LABELS


def unpivot_labels(lines: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot each line to one row per non-null ``label``, with its audit column as ``target``."""
    label_columns = [
        col(source).alias(target) for target, source in LABEL_SOURCES.items()
    ]
    return lines.unpivot(list(id_columns), label_columns, "target", "label").filter(
        col("label").isNotNull()
    )


def count_labels(lines: DataFrame) -> DataFrame:
    """Count the lines for each distinct ``target`` and ``label``."""
    return (
        unpivot_labels(lines).groupBy("target", "label").agg(count("*").alias("lines"))
    )


def count_texts(lines: DataFrame) -> DataFrame:
    """Count the lines for each distinct non-null line text, returned as ``label``."""
    texts = lines.filter(col("text").isNotNull())
    return texts.groupBy(col("text").alias("label")).agg(count("*").alias("lines"))


def apply_rules_by_target(
    rewrite_fn: Callable[[Column, Sequence[Rule]], Column],
    rules: RuleBook,
    phase: Phase = Phase.MAIN,
) -> Column:
    """Apply a rewrite function to ``label`` using the rules for the row's ``target``."""
    return coalesce(
        *[
            rewrite_fn(
                when(col("target") == target, col("label")), rules.of(target, phase)
            )
            for target in LABELS
        ]
    )
