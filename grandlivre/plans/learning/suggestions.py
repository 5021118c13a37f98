"""Classifiers that suggest missing statutory prefixes and journal codes, and detect text language.

Each job holds out some labeled examples from training and publishes its ``accuracy`` on them.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    length,
    lit,
    pmod,
    regexp_replace,
    struct,
    transform,
    upper,
    when,
)

from grandlivre.functions.amounts import magnitude
from grandlivre.functions.text import character_ngrams, words
from grandlivre.operators.classifier import (
    clue,
    to_unit_weight_features,
    held_out_accuracy,
    predict_classes,
)
from grandlivre.operators.evaluation import ensure_parallelism
from grandlivre.operators.joins import keyed_join
from grandlivre.operators.lookups import lookup_map
from grandlivre.schemas import LABEL_RULES
from grandlivre.sinks.publishing import publish_table
from grandlivre.sources.books import Books
from grandlivre.workspace import output_folder

log = logging.getLogger(__name__)

HOLDOUT_MODULUS = 5
HOLDOUT_LENGTH_MODULUS = 4
MIN_EXAMPLE_LENGTH = 8

# Weight of a feature present on all of an account's lines. Normalizing by line count gives
# high- and low-volume accounts equal weight.
_FULL_WEIGHT = 10


def predict_account_prefixes(posted: DataFrame, accounts: DataFrame) -> DataFrame:
    """Predict each posted account's prefix from its line texts, journals and amount magnitudes."""
    sign = F.sign("amount")
    features = concat(
        array(
            _hash_feature("journal", "doc_type", sign),
            _hash_feature("size", magnitude("amount"), sign),
        ),
        _hash_word_features("text"),
    )
    posted = posted.dropna(subset="gl_account")
    line_counts = posted.groupBy("gl_account").agg(count("*").alias("lines"))
    weight = (col("count") * _FULL_WEIGHT / col("lines")).alias("weight")
    account_features = (
        posted.select("gl_account", explode(array_distinct(features)).alias("clue"))
        .groupBy("gl_account", "clue")
        .count()
        .transform(keyed_join, line_counts, "gl_account")
        .groupBy("gl_account", "lines")
        .agg(collect_list(struct("clue", weight)).alias("clues"))
        .transform(
            lookup_map, "gl_account", accounts.select("account", "fr_map"), "known"
        )
        .withColumn("held_out", _is_holdout("gl_account"))
    )
    predictions = predict_classes(account_features, col("clues"))
    return predictions.withColumnsRenamed(
        {"known": "known_prefix", "suggested": "suggested_prefix"}
    )


def predict_document_types(posted: DataFrame) -> DataFrame:
    """Predict each document's type from its text, references, accounts and amounts."""
    features = concat(
        array(
            _hash_feature("account", "gl_account", F.sign("amount")),
            _hash_feature("size", magnitude("amount")),
            _hash_feature("reference", regexp_replace("reference", "[0-9]+", "#")),
        ),
        _hash_word_features("header_text"),
        _hash_word_features("text"),
    )
    documents = (
        posted.dropna(subset="doc_number")
        .select("doc_number", "doc_type", explode(features).alias("clue"))
        .groupBy("doc_number")
        .agg(F.min("doc_type").alias("known"), collect_set("clue").alias("clues"))
        .withColumn("held_out", _is_holdout("doc_number"))
    )
    predictions = predict_classes(documents, to_unit_weight_features(col("clues")))
    return predictions.withColumnsRenamed(
        {"known": "known_type", "suggested": "suggested_type"}
    )


def predict_languages(posted: DataFrame, rules: DataFrame) -> DataFrame:
    """Classify line texts as English or French, training on rule patterns and replacements."""
    language_cols = [upper("pattern").alias("en"), upper("replacement").alias("fr")]
    examples = (
        rules.filter(col("kind").isin("literal", "masked"))
        .unpivot([], language_cols, "side", "label")
        .filter(length("label") >= MIN_EXAMPLE_LENGTH)
        .groupBy("label")
        .agg(when(F.min("side") == F.max("side"), F.min("side")).alias("known"))
        .dropna()
    )
    texts = posted.select(upper("text").alias("label")).dropna()
    labels = (
        texts.union(examples.select("label")).distinct().join(examples, "label", "left")
    )
    padded_text = regexp_replace(
        concat(lit(" "), "label", lit(" ")), r"[^\p{L}'’]+", " "
    )
    ngrams = concat(*[character_ngrams(padded_text, size) for size in (1, 2, 3)])
    features = to_unit_weight_features(transform(ngrams, lambda ngram: clue(ngram)))
    dataset = labels.withColumn(
        "held_out", _is_holdout(length("label"), HOLDOUT_LENGTH_MODULUS)
    )
    predictions = predict_classes(dataset, features, smoothing=0.1)

    confidence = col("confidence")
    french_probability = when(col("suggested") == "fr", confidence).otherwise(
        1 - confidence
    )
    score = coalesce(french_probability, lit(0.5))
    return predictions.select(
        "label",
        col("known").alias("known_language"),
        "held_out",
        score.alias("french_score"),
        when(score >= 0.5, "fr").otherwise("en").alias("language"),
    )


def _hash_feature(namespace: str, *values: Column | str) -> Column:
    """Hash values into a fixed number of buckets to bound the feature count per item."""
    return clue(lit(namespace), *values)


def _hash_word_features(column: str) -> Column:
    return transform(
        words(coalesce(column, lit(""))), lambda word: _hash_feature(column, word)
    )


def _is_holdout(split_key: Column | str, modulus: int = HOLDOUT_MODULUS) -> Column:
    return col("known").isNotNull() & (pmod(split_key, lit(modulus)) == 0)


def _log_accuracy(
    predictions: DataFrame, target_col: str, prediction_col: str, folder: str
) -> None:
    accuracy = held_out_accuracy(predictions, target_col, prediction_col)
    report = publish_table(accuracy, f"{folder}/accuracy").first()
    log.info(
        "Accuracy of %s on %d held-out cases: %s",
        prediction_col,
        report.items,
        report.accuracy,
    )


def suggest_account_prefix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Suggest a statutory prefix for each account and publish the ``unmapped`` subset."""
    books = Books(spark, data_dir)
    folder = output_folder(spark, "suggest_account_prefix", output_dir)
    predictions = predict_account_prefixes(
        ensure_parallelism(books.posted), books.accounts
    )
    _log_accuracy(predictions, "known_prefix", "suggested_prefix", folder)
    publish_table(
        predictions.filter(col("known_prefix").isNull()), f"{folder}/unmapped"
    )
    return predictions


def suggest_document_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Suggest a journal code for each document and publish the ``untyped`` subset."""
    folder = output_folder(spark, "suggest_document_type", output_dir)
    predictions = predict_document_types(
        ensure_parallelism(Books(spark, data_dir).posted)
    )
    _log_accuracy(predictions, "known_type", "suggested_type", folder)
    publish_table(predictions.filter(col("known_type").isNull()), f"{folder}/untyped")
    return predictions


def label_language(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect the language of each line text to identify those that still need translation."""
    books = Books(spark, data_dir)
    folder = output_folder(spark, "label_language", output_dir)
    languages = predict_languages(books.posted, books.read(LABEL_RULES))
    _log_accuracy(languages, "known_language", "language", folder)
    return languages
