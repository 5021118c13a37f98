"""Score document quality with weak supervision, using only built-in Spark functions.

Each labeling function checks one signal and votes good or bad, or abstains. The label model
estimates their accuracies from the whole corpus and scores each document by its posterior
probability, so no single function can reject a document. Texts are read once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat_ws,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from grandlivre.llm.columns import NON_WHITESPACE, let
from grandlivre.llm.label_model import LabelModel, fit_label_model, vote
from grandlivre.workspace import materialize_as_table

REPEAT_WINDOW = 8
_SHORT_WORD = 3


def quality_signals(text: Column) -> Column:
    """Return a struct of counts over the full text. All counts are 0 for null or empty text.

    ``word_chars`` counts code points in words and ``n_symbols`` counts any of ``#*$%&|<>``.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    words covered by an 8-gram that repeats within the text, including its first occurrence.
    """
    text = coalesce(text, lit(""))

    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def build_signals(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": count_matches(r"[#*$%&|<>]"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_distinct_words": size(array_distinct(words)),
            "n_short_words": size(
                F.filter(words, lambda word: length(word) <= _SHORT_WORD)
            ),
            "n_lines": size(lines),
            "n_sentences": count_matches(r"[.!?](?<![.!?]{2})(?![^\s\"')])"),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_non_letters": count_matches(r"[^\p{L}\s]"),
            "n_shouts": count_matches(r"[!?]{2,}"),
        }
        return struct(
            *[value.cast("long").alias(name) for name, value in counts.items()]
        )

    all_words = array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE))
    return let(
        all_words,
        lambda words: let(all_lines, lambda lines: build_signals(words, lines)),
    )


def quality_votes() -> dict[str, Column]:
    """Return the labeling functions over ``quality_signals``. A positive vote means good quality."""

    def ratio(numerator: str, denominator: str) -> Column:
        return try_divide(numerator, denominator)

    n_words = col("n_words")
    mean_word_length = ratio("word_chars", "n_words")
    repeated = ratio("n_repeat_words", "n_words")
    distinct = ratio("n_distinct_words", "n_words")
    short = ratio("n_short_words", "n_words")
    non_letters = ratio("n_non_letters", "word_chars")
    uppercase = ratio("n_capitals", "word_chars")
    sentences = ratio("n_sentences", "n_words")
    symbols = ratio("n_symbols", "n_words")
    is_long = n_words >= 50
    return {
        "length": vote(is_long, n_words < 20),
        "word_length": vote(None, ~mean_word_length.between(3, 10)),
        "symbols": vote(symbols < 0.02, symbols > 0.1),
        "letters": vote(non_letters < 0.06, non_letters > 0.1),
        "capitals": vote(None, uppercase > 0.3),
        "shouting": vote(None, ratio("n_shouts", "n_words") > 0.05),
        "repeated_lines": vote(None, ratio("n_dup_lines", "n_lines") > 0.3),
        "repeated_phrases": vote(repeated < 0.1, repeated > 0.25),
        "variety": vote(None, distinct < least(lit(0.3), 5 / sqrt(n_words + 1))),
        "function_words": vote(None, is_long & ~short.between(0.1, 0.7)),
        "sentences": vote(None, is_long & (sentences < 0.01)),
    }


def score_quality(docs: DataFrame, model: LabelModel | None = None) -> DataFrame:
    """Return ``doc_id``, the signals, the ``votes`` and the posterior ``quality`` for each row.

    If ``model`` is omitted, one is fitted on all rows, including duplicates. Ids may be null or
    duplicated. For a text with no words, only the length rule votes.

    Texts are never truncated. Other columns are ignored, and empty input produces empty output.
    """
    signals_df = docs.select("doc_id", inline(array(quality_signals(col("text")))))
    materialized_df = materialize_as_table(signals_df)
    votes = quality_votes()
    model = model or fit_label_model(materialized_df, votes)
    return materialized_df.select(
        "*",
        struct(*[vote_col.alias(rule) for rule, vote_col in votes.items()]).alias(
            "votes"
        ),
        model.probability(votes).alias("quality"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams, using a cheap hash check before the exact comparison."""
    starts = sequence(lit(1), size(words) - REPEAT_WINDOW + 1)

    def window_at(start: Column) -> Column:
        return F.slice(words, start, REPEAT_WINDOW)

    def to_entry(start: Column) -> Column:
        return struct(
            concat_ws(" ", window_at(start)).alias("window"), start.alias("start")
        )

    def find_repeats(entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_window, next_window = (
                get(entries, index + step)["window"] for step in (-1, 1)
            )
            return (entry["window"] == prev_window) | (entry["window"] == next_window)

        return sort_array(F.filter(entries, is_duplicate)["start"])

    def count_covered(repeat_starts: Column) -> Column:
        def count_new(start: Column, index: Column) -> Column:
            return least(start - get(repeat_starts, index - 1), lit(REPEAT_WINDOW))

        return aggregate(
            transform(repeat_starts, count_new), lit(0), lambda acc, n: acc + n
        )

    hashes = transform(starts, lambda start: xxhash64(window_at(start)))
    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(size(array_distinct(hashes)) > size(words) - REPEAT_WINDOW, 0)
        .otherwise(
            let(
                let(sort_array(transform(starts, to_entry)), find_repeats),
                count_covered,
            )
        )
    )
