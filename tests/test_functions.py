"""Tests for text, date and amount functions against hand-computed values."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from grandlivre.functions import amounts, dates, text
from tests.helpers import make_df, values

TEXT_CASES = [
    (text.collapse_blanks, {"a   b": "a b", "a + b": "a + b", "a\t\tb  ": "a\t\tb "}),
    (text.strip_leading_digits, {"12a3": "a3", "٣٤x": "x", "²x": "²x", "a\n1": "a\n1"}),
    (text.strip_leading_blanks, {"\N{NO-BREAK SPACE}\t\n a ": "a "}),
    (text.strip_leading_symbols, {"--ÉVAL": "ÉVAL", "« _a": "_a", "-½": "½", "!?": ""}),
    (text.strip_null_tokens, {"a nan b": "ab", "nan b": "nan b", "a n NaT an b": "ab"}),
    (
        text.whole_cell_ampersand,
        {"&": " ET ", " & ": " ET ", "A & B": "A & B", "& ": "& "},
    ),
    (text.fold_accents, {"ÉÔÀÈÛ ÇÊé": "EOAEU ÇÊé"}),
    (
        text.keep_basic_chars,
        {"AÇ-B & C": "A-B  C", "a\N{NO-BREAK SPACE}🏺": "a\N{NO-BREAK SPACE}"},
    ),
    (text.sanitize, {"12 -  straße   à ça": "STRASSE A A", "ç 1": "1", "- 12": "12"}),
    (text.words, {"l’été 2x": ["L", "ÉTÉ", "X"], "": []}),
    (
        lambda column: text.character_ngrams(column, 2),
        {"a🏺\n": ["a🏺", "🏺\n"], "a": []},
    ),
    (
        lambda column: text.word_ngrams(text.words(column), 2),
        {"a b a": ["A", "B", "A B", "B A"]},
    ),
    (
        dates.parse_entry_date,
        {
            "29022020": date(2020, 2, 29),
            "29022019": None,
            "31121899": None,
            "1012019": None,
        },
    ),
]


def apply_column_function(spark, function, inputs, data_type="string"):
    df = make_df(spark, [(value,) for value in inputs], f"value {data_type}")
    return values(df.select(function(col("value")).alias("result")), "result")


@pytest.mark.parametrize(("function", "cases"), TEXT_CASES)
def test_text_functions_return_expected_values_and_preserve_null(
    spark, function, cases
):
    assert apply_column_function(spark, function, [*cases, None]) == [
        *cases.values(),
        None,
    ]


@pytest.mark.parametrize(
    ("predicate", "true_for", "false_for"),
    [
        (text.is_numeric_label, ["007", "²½", "٣"], ["", "1\n", "1.5", "-1", None]),
        (text.is_blank, ["", " \N{NO-BREAK SPACE}\r"], [" a", None]),
        (
            lambda column: text.starts_with(column, "MB", "MK"),
            ["MK1", "MB"],
            ["mk", " MK", None],
        ),
    ],
)
def test_predicates_are_never_null(spark, predicate, true_for, false_for):
    expected = [True] * len(true_for) + [False] * len(false_for)
    assert apply_column_function(spark, predicate, true_for + false_for) == expected


def test_fiscal_window_includes_the_year_and_later_fourth_quarters(spark):
    cases = {
        date(2017, 12, 31): False,
        date(2018, 9, 30): False,
        date(2018, 10, 1): True,
        date(2019, 1, 1): True,
        date(2020, 9, 30): False,
        date(2020, 10, 1): True,
    }
    in_window = apply_column_function(
        spark, lambda column: dates.in_fiscal_window(column, "2019"), cases, "date"
    )
    assert in_window == list(cases.values())


@pytest.mark.parametrize(
    "year", ["19", "20190", "2019\n", " 2019", "２０１９", 2019, None]
)
def test_financial_year_must_be_four_digits(year):
    with pytest.raises(ValueError, match="four digits"):
        dates.parse_financial_year(year)


def test_invalid_date_literal_is_null(spark):
    assert apply_column_function(
        spark, lambda _: dates.date_literal("2018-02-30"), [""]
    ) == [None]


def test_amount_parts_and_magnitude(spark):
    inputs = [Decimal("-100.00"), Decimal(0), Decimal("7.50")]
    assert apply_column_function(
        spark, amounts.debit_part, inputs, "decimal(18,2)"
    ) == [0, 0, Decimal("7.50")]
    assert apply_column_function(
        spark, amounts.credit_part, inputs, "decimal(18,2)"
    ) == [-100, 0, 0]
    assert apply_column_function(spark, amounts.magnitude, inputs, "decimal(18,2)") == [
        3,
        0,
        1,
    ]
