"""Text predicates and cleaning helpers. Character classes are Unicode-aware; nulls propagate."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    upper,
    when,
)

WHITE_SPACE = r"\p{IsWhite_Space}"
BASIC_CHARACTERS = rf"A-Za-z0-9\-{WHITE_SPACE}"

# The audit file folds only these accented capitals to their ASCII equivalents. Others are removed.
FOLDED_ACCENTS = "ÉÔÀÈÛ"
PLAIN_LETTERS = "EOAEU"

# Missing-value placeholders that spreadsheets leave inside text, in removal order.
NULL_TOKENS = (" NaT ", " NAN ", " nan ", " nannan ")


def is_numeric_label(text: Column) -> Column:
    """Check whether the text is non-empty and contains only numeric characters; false for null."""
    return coalesce(text.rlike(r"\A\p{N}+\z"), lit(False))


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or only whitespace; false for null."""
    return coalesce(~text.rlike(f"[^{WHITE_SPACE}]"), lit(False))


def starts_with(text: Column, *prefixes: str) -> Column:
    """Check whether the text starts with any of the prefixes; false for null."""
    has_prefix = lit(False)
    for prefix in prefixes:
        has_prefix |= text.startswith(prefix)
    return coalesce(has_prefix, lit(False))


def concat_null_as_empty(*cols: Column) -> Column:
    """Concatenate string columns, treating nulls as empty strings."""
    return concat_ws("", *cols)


def collapse_blanks(text: Column) -> Column:
    """Collapse consecutive spaces into one. Tabs and non-breaking spaces are preserved."""
    return regexp_replace(text, "  +", " ")


def strip_leading_digits(text: Column, replacement: str = "") -> Column:
    """Replace leading decimal digits with ``replacement``."""
    return regexp_replace(text, r"\A\p{Nd}+", replacement)


def strip_leading_blanks(text: Column) -> Column:
    """Remove leading whitespace."""
    return regexp_replace(text, rf"\A{WHITE_SPACE}+", "")


def strip_leading_symbols(text: Column) -> Column:
    """Remove everything before the first letter, number or underscore."""
    return regexp_replace(text, r"\A[^\p{L}\p{N}_]+", "")


def strip_null_tokens(text: Column) -> Column:
    """Remove missing-value placeholders, including the space on either side."""
    for token in NULL_TOKENS:
        text = replace(text, lit(token))
    return text


def whole_cell_ampersand(text: Column) -> Column:
    """Replace an ampersand with " ET " only when it is the entire value."""
    return when(text.isin("&", " & "), " ET ").otherwise(text)


def fold_accents(text: Column) -> Column:
    """Replace the characters in ``FOLDED_ACCENTS`` with their ASCII equivalents."""
    for accented, unaccented in zip(FOLDED_ACCENTS, PLAIN_LETTERS, strict=True):
        text = replace(text, lit(accented), lit(unaccented))
    return text


def keep_basic_chars(text: Column) -> Column:
    """Remove everything except ASCII letters, ASCII digits, hyphens and whitespace."""
    return regexp_replace(text, f"[^{BASIC_CHARACTERS}]+", "")


def sanitize(text: Column) -> Column:
    """Normalize text to uppercase ``BASIC_CHARACTERS``, stripping leading digits, then symbols."""
    stripped = strip_leading_symbols(strip_leading_digits(upper(collapse_blanks(text))))
    return strip_leading_blanks(keep_basic_chars(fold_accents(stripped)))


def extract_words(text: Column) -> Column:
    """Tokenize text into runs of letters, preserving case."""
    return regexp_extract_all(text, lit(r"\p{L}+"), 0)


def words(text: Column) -> Column:
    """Tokenize text into runs of letters and uppercase each token."""
    return transform(extract_words(text), lambda token: upper(token))


def word_ngrams(tokens: Column, max_words: int) -> Column:
    """Return the distinct n-grams of 1 to ``max_words`` words as space-separated strings."""

    def build_ngrams(n: int) -> Column:
        ngrams = transform(tokens, lambda _, index: F.slice(tokens, index + 1, n))
        return transform(ngrams, lambda ngram: array_join(ngram, " "))

    return array_distinct(concat(*[build_ngrams(n) for n in range(1, max_words + 1)]))


def character_ngrams(text: Column, size: int) -> Column:
    """Return all character n-grams of ``size`` code points, from left to right."""
    return regexp_extract_all(text, lit(f"(?s)(?=(.{{{size}}}))."), 1)
