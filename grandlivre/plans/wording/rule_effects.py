"""Rewrite rule diagnostics for a ledger: usage, dependencies and mid-word matches."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_union,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    lit,
    regexp_like,
    when,
)

from grandlivre.functions.rewrite import matching_rules, rewrite_steps
from grandlivre.plans.wording.distinct_labels import apply_rules_by_target, count_labels
from grandlivre.rulebook import RuleBook
from grandlivre.schemas import LABELS
from grandlivre.sources.books import Books


def count_rule_matches(lines: DataFrame, rules: RuleBook) -> DataFrame:
    """Count the lines each main rule matches before any rewrite and changes when run in order."""
    matched = col("matched")
    altered = col("altered")
    changes_label = array_contains(altered, col("seq"))
    hit_counts = (
        _trace_labels(lines, rules)
        .withColumn("seq", explode(array_union(matched, altered)))
        .groupBy("seq")
        .agg(
            _sum_lines_where(array_contains(matched, col("seq"))).alias(
                "matching_lines"
            ),
            _sum_lines_where(changes_label).alias("changed_lines"),
            count_if(changes_label).alias("changed_labels"),
        )
    )
    status = (
        when(col("changed_lines") > 0, "active")
        .when(col("matching_lines") > 0, "shadowed")
        .otherwise("unused")
    )
    rules_df = _rules_to_dataframe(lines.sparkSession, rules).select("seq", "target")
    return (
        rules_df.join(hit_counts, "seq", "left").fillna(0).withColumn("status", status)
    )


def find_rule_dependencies(lines: DataFrame, rules: RuleBook) -> DataFrame:
    """Find rule pairs where one rule's output lets another change a label it did not match."""
    enabling_steps = F.filter(
        "steps", lambda step: regexp_like(step.text_after, col("regex"))
    )
    return (
        _trace_labels(lines, rules)
        .withColumn("seq", explode(array_except("altered", "matched")))
        .join(_rules_to_dataframe(lines.sparkSession, rules), ["seq", "target"])
        .withColumns({"feeder_seq": get(enabling_steps, 0).seq, "fed_seq": col("seq")})
        .groupBy("feeder_seq", "fed_seq", "target")
        .agg(*_label_summary_aggs())
    )


def find_midword_matches(lines: DataFrame, rules: RuleBook) -> DataFrame:
    """Find literal rules whose match starts or ends inside a word in at least one label."""
    pattern = col("pattern")
    letter = lit(r"\p{L}")
    starts_midword = pattern.rlike(r"\A\p{L}") & regexp_like(
        "label", concat(letter, "regex")
    )
    ends_midword = pattern.rlike(r"\p{L}\z") & regexp_like(
        "label", concat("regex", letter)
    )
    return (
        count_labels(lines)
        .withColumn("seq", explode(apply_rules_by_target(matching_rules, rules)))
        .join(
            _rules_to_dataframe(lines.sparkSession, rules).filter(~col("is_regex")),
            ["seq", "target"],
        )
        .filter(starts_midword | ends_midword)
        .groupBy("seq", "target", "pattern")
        .agg(*_label_summary_aggs())
    )


def _trace_labels(lines: DataFrame, rules: RuleBook) -> DataFrame:
    trace_columns = {
        "steps": apply_rules_by_target(rewrite_steps, rules),
        "matched": apply_rules_by_target(matching_rules, rules),
    }
    return (
        count_labels(lines)
        .withColumns(trace_columns)
        .withColumn("altered", col("steps.seq"))
    )


def _rules_to_dataframe(spark: SparkSession, rules: RuleBook) -> DataFrame:
    string_fields = dict.fromkeys(("target", "pattern", "regex"), pa.string())
    schema = pa.schema({"seq": pa.int64(), "is_regex": pa.bool_(), **string_fields})
    records = [
        {
            **rule._asdict(),
            "target": target,
            "is_regex": rule.is_regex,
            "regex": rule.jvm_regex,
        }
        for target in LABELS
        for rule in rules.of(target)
        if rule.kind != "mark"
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def _sum_lines_where(condition: Column) -> Column:
    return F.sum(when(condition, col("lines")))


def _label_summary_aggs() -> list[Column]:
    return [
        count("*").alias("labels"),
        F.sum("lines").alias("lines"),
        F.min("label").alias("example"),
    ]


def rule_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify translation rules as active, shadowed by earlier rules, or unused."""
    books = Books(spark, data_dir)
    return count_rule_matches(books.posted, books.rules())


def rule_feeding_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rules that depend on another rule's output; their order must be kept or corrected."""
    books = Books(spark, data_dir)
    return find_rule_dependencies(books.posted, books.rules())


def rule_midword_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rules that match inside longer words and may corrupt them."""
    books = Books(spark, data_dir)
    return find_midword_matches(books.posted, books.rules())
