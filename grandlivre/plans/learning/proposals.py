"""Rewrite rule proposals for untranslated text, learned from existing translations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    crc32,
    desc,
    explode,
    left,
    length,
    lit,
    lower,
    max_by,
    size,
    sort_array,
    split,
    struct,
    substr,
    trim,
    upper,
    when,
)

from grandlivre.functions.rewrite import Rule
from grandlivre.functions.text import extract_words, word_ngrams, words
from grandlivre.plans.wording.translation import find_unchanged_texts
from grandlivre.schemas import LABEL_RULES
from grandlivre.sources.books import Books
from grandlivre.workspace import materialize

MAX_PHRASE_WORDS = 3
MIN_DICE = 0.6

# Shorter French words are articles and prepositions, which never translate an English noun.
MIN_CONTENT_LETTERS = 3


def collect_known_translations(rules: DataFrame, headers: DataFrame) -> DataFrame:
    """Return pairs of uppercase ``english`` words and ``french`` text, with source row counts."""
    french = trim("replacement")
    return (
        rules.select("pattern", "replacement")
        .union(headers)
        .filter(french.rlike(rf"\p{{L}}{{{MIN_CONTENT_LETTERS}}}"))
        .groupBy(
            array_join(words(col("pattern")), " ").alias("english"),
            upper(french).alias("capitals"),
        )
        .agg(F.max(french).alias("french"), count("*").alias("rows"))
        .filter(col("english") != "")
        .drop("capitals")
    )


def learn_word_alignments(translations: DataFrame) -> DataFrame:
    """Learn unambiguous ``english`` to ``french`` word alignments from the translations.

    Words are aligned by co-occurrence, not position. Two words align when they repeatedly occur in
    the same translations (``confidence`` is the Dice coefficient) and each is the other's unique
    best match. If that leaves exactly one unaligned word on each side of a translation, those two
    are aligned by elimination, unless the French word also aligns that way to another English word.
    """
    sentences = materialize(_tokenize_translations(translations).distinct())

    def count_occurrences(tokens_col: str, word_col: str) -> DataFrame:
        tokens = sentences.select(explode(tokens_col).alias(word_col))
        return tokens.groupBy(word_col).agg(count("*").alias(f"{tokens_col}_count"))

    def is_unique_best_match(word_col: str) -> Column:
        return (
            count("*").over(Window.partitionBy(word_col).orderBy(desc("confidence")))
            == 1
        )

    pairs = sentences.withColumn("english", explode("en")).withColumn(
        "french", explode("fr")
    )
    mutual_alignments = materialize(
        pairs.groupBy("english", "french")
        .count()
        .join(count_occurrences("en", "english"), "english")
        .join(count_occurrences("fr", "french"), "french")
        .withColumn(
            "confidence", 2 * col("count") / (col("en_count") + col("fr_count"))
        )
        .withColumn(
            "mutual", is_unique_best_match("english") & is_unique_best_match("french")
        )
        .filter(col("mutual") & (col("count") > 1) & (col("confidence") >= MIN_DICE))
        .select("english", "french", "confidence")
    )
    residual_alignments = (
        pairs.join(mutual_alignments, ["english", "french"], "left")
        .groupBy("en", "fr")
        .agg(
            *[
                array_except(
                    tokens_col, collect_set(when(col("confidence") > 0, col(word_col)))
                )
                for tokens_col, word_col in (("en", "english"), ("fr", "french"))
            ],
            coalesce(F.min("confidence"), lit(1.0)),
        )
        .toDF("en", "fr", "english", "french", "confidence")
        .filter((size("english") == 1) & (size("french") == 1))
        .withColumns({"english": col("english")[0], "french": col("french")[0]})
        .join(mutual_alignments, "english", "anti")
        .transform(_select_best_translation, col("confidence"))
        .withColumn("rivals", count("*").over(Window.partitionBy("french")) - 1)
        .filter((col("confidence") > 0.5) & (col("rivals") == 0))
    )
    return mutual_alignments.unionByName(residual_alignments.drop("rivals"))


def evaluate_holdout_precision(
    translations: DataFrame, holdout_modulus: int = 5
) -> DataFrame:
    """Return one row with the count of learned ``words`` in the holdout set and their precision.

    An alignment is correct if the held-out French text contains the learned French word.
    """
    is_holdout = crc32("english") % holdout_modulus == 0
    return (
        _tokenize_translations(translations.filter(is_holdout))
        .withColumn("english", explode("en"))
        .join(learn_word_alignments(translations.filter(~is_holdout)), "english")
        .agg(
            count("*").alias("words"),
            avg(array_contains("fr", col("french")).cast("int")).alias("precision"),
        )
    )


def propose_rules(
    lines: DataFrame, rules: Sequence[Rule], translations: DataFrame, min_lines: int = 5
) -> DataFrame:
    """Propose literal rules for phrases on at least ``min_lines`` lines that no rule changes.

    Patterns keep the ledger's spelling. ``basis`` is 'phrase' for a case-insensitive match on a
    known phrase, or 'word' for a single learned word. Phrases are not translated word by word,
    since French would reorder and inflect them. Add accepted rules in descending order of
    ``words``, longest first.
    """
    translations = materialize(translations)
    label = col("label")
    candidates = materialize(
        find_unchanged_texts(lines, rules)
        .withColumn("runs", extract_words(label))
        .withColumn("pattern", explode(word_ngrams(col("runs"), MAX_PHRASE_WORDS)))
        .filter(label.contains(col("pattern")))
        .groupBy("pattern")
        .agg(F.sum("lines").alias("lines"))
        .filter((col("lines") >= min_lines) & (length("pattern") > MIN_CONTENT_LETTERS))
        .withColumns(
            {"english": upper("pattern"), "words": size(split("pattern", " "))}
        )
    )
    phrase_matches = candidates.join(
        _select_best_translation(translations, col("rows")), "english"
    )
    french_words = translations.select(explode(words(col("french"))).alias("english"))
    lexicon = learn_word_alignments(translations).join(french_words, "english", "anti")
    word_matches = candidates.join(translations, "english", "anti").join(
        lexicon, "english"
    )
    proposals = phrase_matches.withColumn("basis", lit("phrase")).unionByName(
        word_matches.withColumn("basis", lit("word"))
    )
    return _drop_subsumed_phrases(materialize(proposals)).select(
        "pattern",
        _match_case(col("french"), col("pattern")).alias("replacement"),
        "words",
        "lines",
        "basis",
        F.round("confidence", 4).alias("confidence"),
    )


def _select_best_translation(candidates: DataFrame, evidence: Column) -> DataFrame:
    return candidates.groupBy("english").agg(
        max_by("french", struct(evidence, "french")).alias("french"),
        (F.max(evidence) / F.sum(evidence)).alias("confidence"),
    )


def _tokenize_translations(translations: DataFrame) -> DataFrame:
    """Tokenize each translation into sets of English and French content words."""

    def tokenize(column: str) -> Column:
        tokens = F.filter(
            words(col(column)), lambda word: length(word) >= MIN_CONTENT_LETTERS
        )
        return sort_array(array_distinct(tokens))

    return translations.select(
        tokenize("english").alias("en"), tokenize("french").alias("fr")
    )


def _drop_subsumed_phrases(proposals: DataFrame) -> DataFrame:
    """Drop phrases that only occur within a longer proposed phrase."""
    ngrams = array_remove(
        word_ngrams(split("pattern", " "), MAX_PHRASE_WORDS), col("pattern")
    )
    subphrases = proposals.select(explode(ngrams).alias("pattern"), "lines")
    return proposals.join(subphrases, ["pattern", "lines"], "anti")


def _match_case(text: Column, reference: Column) -> Column:
    return (
        when(reference == upper(reference), upper(text))
        .when(reference == lower(reference), lower(text))
        .otherwise(concat(upper(left(text, lit(1))), lower(substr(text, lit(2)))))
    )


def propose_rewrite_rules(
    spark: SparkSession, data_dir: str, min_lines: int = 5
) -> DataFrame:
    """Propose French rewrite rules for frequent phrases the current rules leave untranslated."""
    books = Books(spark, data_dir)
    translations = collect_known_translations(books.read(LABEL_RULES), books.headers)
    return propose_rules(
        books.posted, books.rules().of("EcritureLib"), translations, min_lines
    )
