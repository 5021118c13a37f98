"""Label profiling: cardinality, frequent values and near-duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    regexp_replace,
    struct,
    trim,
    upper,
    when,
    xxhash64,
)

from grandlivre.functions.dates import format_year_month, month_start
from grandlivre.functions.text import WHITE_SPACE
from grandlivre.operators.trigram_similarity import similar_pairs
from grandlivre.plans.wording.distinct_labels import unpivot_labels
from grandlivre.sources.books import Books


def group_by_template(lines: DataFrame) -> DataFrame:
    """Group line texts by template, masking numbers and normalizing case and whitespace."""
    masked_text = regexp_replace(upper("text"), "[0-9]+", "#")
    template = trim(regexp_replace(masked_text, f"{WHITE_SPACE}+", " "))
    has_text = col("text").isNotNull()
    return (
        lines.filter(has_text)
        .groupBy("text", "gl_account")
        .count()
        .withColumn("template", template)
        .groupingSets(
            [["template", "text"], ["template", "gl_account"]],
            "template",
            "text",
            "gl_account",
        )
        .agg(F.sum("count").alias("lines"))
        .groupBy("template")
        .agg(
            F.sum(when(has_text, col("lines"))).alias("lines"),
            count("text").alias("variants"),
            count("gl_account").alias("accounts"),
            F.min(when(has_text, struct(-col("lines"), "text"))).text.alias(
                "usual_text"
            ),
        )
    )


def find_frequent_texts(lines: DataFrame, min_share: float) -> DataFrame:
    """Return exact counts for texts on at least ``min_share`` of the lines with non-null text.

    A fixed-size sketch selects at most 2 / ``min_share`` candidates and a second scan counts only
    those, which avoids shuffling the long tail of rare texts.
    """
    texts = lines.select("text").dropna()
    candidates = texts.freqItems(["text"], min_share / 2).select(
        explode("text_freqItems")
    )
    return (
        texts.join(
            broadcast(candidates.toDF("label")), col("text") == col("label"), "left"
        )
        .groupBy("label")
        .agg(count("*").alias("estimated_lines"))
        .agg(
            collect_list(struct("*")).alias("counted"),
            F.sum("estimated_lines").alias("total_lines"),
        )
        .select(inline("counted"), "total_lines")
        .filter(col("label").isNotNull())
        .filter(col("estimated_lines") / col("total_lines") >= min_share)
    )


def estimate_distinct_labels(lines: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate monthly and cumulative distinct label counts per target using HyperLogLog."""
    dated = lines.dropna(subset="posting_date").withColumn(
        "start", month_start("posting_date")
    )
    # Hash the labels first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("label"), precision_bits)
    running_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("target").orderBy("start")
    )
    return (
        unpivot_labels(dated, "start")
        .groupBy("target", "start")
        .agg(count("*").alias("lines"), sketch.alias("sketch"))
        .select(
            "target",
            format_year_month("start").alias("month"),
            "lines",
            hll_sketch_estimate("sketch").alias("month_labels"),
            hll_sketch_estimate(running_sketch).alias("labels_so_far"),
        )
    )


def find_spelling_variants(lines: DataFrame, threshold: float) -> DataFrame:
    """Normalize line texts to uppercase words and find pairs with high trigram similarity."""
    normalized_text = trim(regexp_replace(upper("text"), r"\P{L}+", " "))
    labels = lines.select(normalized_text.alias("label")).distinct()
    return similar_pairs(labels, threshold).toDF("label_a", "label_b", "similarity")


def label_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group line texts that differ only in numbers, case or spacing, so one rule can cover them."""
    return group_by_template(Books(spark, data_dir).posted)


def frequent_labels(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Report line texts frequent enough to justify a manual review of their translation."""
    return find_frequent_texts(Books(spark, data_dir).posted, min_share)


def approx_distinct_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct labels to translate, per month and cumulatively."""
    return estimate_distinct_labels(Books(spark, data_dir).posted)


def similar_labels(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Report near-duplicate line texts that could share a translation rule."""
    return find_spelling_variants(Books(spark, data_dir).posted, threshold)
