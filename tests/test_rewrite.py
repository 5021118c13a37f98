"""Tests for ordered rewrite rules against hand-computed cases and a reference implementation."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from grandlivre.functions.rewrite import (
    KINDS,
    MAX_NESTED_RULES,
    Rule,
    matching_rules,
    rewrite,
    rewrite_passes,
    rewrite_steps,
)
from grandlivre.plans.wording.translation import (
    translate_builtin_vocabulary,
    translate_legacy_vocabulary,
)
from grandlivre.rulebook import Phase, RuleBook
from grandlivre.schemas import LABEL_RULES, LABEL_SOURCES
from tests.helpers import make_df, line, collect_row_counts, values, write_books

MARK_RULE = ("mark", "", "")
NON_MATCHING_RULES = [("literal", "never there", "")] * MAX_NESTED_RULES


def make_rules(entries):
    return [Rule(seq, *entry) for seq, entry in enumerate(entries)]


def fold(text, rules):
    """Apply the rules in order and return the final text and a list of (seq, text) changes."""
    text_at_mark, changes = text, []
    for rule in rules:
        pattern = rule.pattern if "regex" in rule.kind else re.escape(rule.pattern)
        if rule.kind == "mark":
            text_at_mark = text
        elif "masked" not in rule.kind or re.search(pattern, text_at_mark):
            rewritten = re.sub(pattern, lambda _, rule=rule: rule.replacement, text)
            if rewritten != text:
                changes.append((rule.seq, text := rewritten))
    return text, changes


def labels(spark, texts):
    return make_df(spark, [(text,) for text in texts], "label string")


@pytest.mark.parametrize(
    ("entries", "cases"),
    [
        ([("regex", "JULY.", "Juillet")], {"JULY 18": "Juillet18", "JULY": "JULY"}),
        ([("regex", "a.", "_")], {"a\n": "a\n", "a\r": "_", "a🏺": "_", "A1": "A1"}),
        ([("regex", "a (b)", "_")], {"a (b)": "a (b)", "a b": "_"}),
        ([("regex", "a + b", "_")], {"a + b": "a + b", "a   b": "_"}),
        ([("regex", r"^\d+", "")], {"٣1a2": "a2"}),
        ([("regex", r"\w+", "X")], {"m²": "X"}),
        ([("regex", "(a)", r"$1\1")], {"a": r"$1\1"}),
        ([("literal", "a.", "_")], {"ab a.": "ab _"}),
        ([("literal", "aa", "a")], {"aaaaa": "aaa"}),
        ([("literal", "X", "Yb"), ("literal", "b", "Z")], {"X": "YZ"}),
        ([("literal", "b", "Z"), ("literal", "X", "Yb")], {"X": "Yb"}),
        (
            [MARK_RULE, ("masked", "X", "Yb"), ("masked", "b", "Z")],
            {"X": "Yb", "Xb": "YZZ"},
        ),
        ([("masked", "X", "Yb"), MARK_RULE, ("masked_regex", "Y.", "Z")], {"X": "Z"}),
    ],
)
def test_short_and_long_rule_lists_produce_expected_output(spark, entries, cases):
    short_rules = make_rules(entries)
    long_rules = make_rules(entries + NON_MATCHING_RULES)
    df = labels(spark, [*cases, None])
    result_df = df.select(rewrite(df.label, short_rules), rewrite(df.label, long_rules))
    assert result_df.collect() == [
        (expected, expected) for expected in [*cases.values(), None]
    ]


pieces = st.text("ab🏺\n", max_size=3)
regexes = st.lists(
    st.sampled_from(["a", "b", ".", "a+", "(ab)+", "🏺"]), min_size=1, max_size=3
)
random_entries = st.tuples(st.sampled_from(KINDS), regexes.map("".join), pieces)


@settings(max_examples=25, deadline=None, derandomize=True, database=None)
@given(
    st.lists(random_entries, min_size=4, max_size=12),
    st.lists(st.text("ab.+🏺\n", max_size=8), min_size=30, max_size=40),
)
def test_random_rules_match_python_reference(spark, entries, texts):
    rules = make_rules(entries)
    unmasked_rules = [rule for rule in rules if not rule.is_masked]
    df = labels(spark, texts).coalesce(1)
    result_df = df.select(
        rewrite(df.label, rules),
        rewrite_steps(df.label, rules),
        rewrite(df.label, unmasked_rules),
    )
    assert result_df.collect() == [
        (*fold(text, rules), fold(text, unmasked_rules)[0]) for text in texts
    ]


def test_matching_rules_checks_only_the_original_text(spark):
    rules = make_rules(
        [MARK_RULE, ("literal", "a", "b"), ("literal", "b", "c"), ("regex", "a.", "")]
    )
    df = labels(spark, ["a", "aa", ""])
    matches_df = df.withColumn("found", matching_rules(df.label, rules))
    assert values(matches_df, "found") == [[1], [1, 3], []]


def test_rewrite_passes_stops_at_fixed_point_or_max_passes(spark):
    rules = make_rules([("literal", "aa", "a"), ("literal", "b", "bb")])
    df = labels(spark, ["aaaa", "b", "c"])
    result_df = df.withColumn("passes", rewrite_passes(df.label, rules, max_passes=3))
    assert values(result_df, "passes") == [["aa", "a"], ["bb", "bbbb", "b" * 8], []]


def test_rule_book_orders_by_seq_within_one_profile(spark):
    rows = [
        (9, "current", "PieceRef", 1, "literal", "b", None),
        (1, "legacy", "PieceRef", 1, "literal", "c", "x"),
        (2, "current", "PieceRef", 1, "literal", "a", "x"),
    ]
    rule_book = RuleBook.from_table(make_df(spark, rows, LABEL_RULES.schema))
    assert rule_book.of("PieceRef") == [
        Rule(2, "literal", "a", "x"),
        Rule(9, "literal", "b", ""),
    ]
    assert not rule_book.of("PieceRef", Phase.POLISH)


@pytest.mark.parametrize(
    "rule",
    [
        ("Debit", 1, "literal", "a"),
        ("PieceRef", 4, "literal", "a"),
        ("PieceRef", 1, "fuzzy", "a"),
        ("PieceRef", 1, "literal", ""),
        ("PieceRef", 1, "regex", "(a"),
    ],
)
def test_rule_book_rejects_invalid_rules(spark, rule):
    with pytest.raises(ValueError, match="Rule 7"):
        RuleBook.from_table(
            make_df(spark, [(7, "current", *rule, "")], LABEL_RULES.schema)
        )


def test_builtin_vocabulary_translates_all_three_labels(spark, tmp_path):
    posted = [
        line(
            text="TAX FEES DECEMBER 18",
            header_text="Hotel Tax & Meals",
            reference="Aug 1",
        )
    ]
    data_dir = write_books(
        tmp_path, gl_posted=posted, gl_parked=[line(text=""), line(text=None)]
    )
    assert set(
        collect_row_counts(
            translate_builtin_vocabulary(spark, data_dir).drop("polished")
        )
    ) == {
        ("EcritureLib", "TAX FEES DECEMBER 18", "FRAIS D'IMPÔT Décembre18", True),
        ("EcritureLib", "", "", False),
        ("JournalLib", "Hotel Tax & Meals", "Taxe hôtelière & Repas", True),
        ("PieceRef", "Aug 1", "Août1", True),
    }


def test_builtin_vocabulary_matches_python_reference(spark, awkward_dir):
    rule_book = RuleBook.builtin()
    for row in translate_builtin_vocabulary(spark, awkward_dir).collect():
        main_rules, repair_rules, polish_rules = (
            rule_book.of(row.target, phase) for phase in Phase
        )
        assert row.rewritten == fold(row.label, [*main_rules, *repair_rules])[0]
        assert row.polished == fold(row.rewritten.upper(), polish_rules)[0]


def test_each_label_and_profile_has_its_own_builtin_rules(spark, tmp_path, caplog):
    current_and_legacy = {
        ("JournalLib", "T&E"): ("VD", "VD"),
        ("EcritureLib", "T&E"): ("T&E", "T&E"),
        ("EcritureLib", "T/&E"): ("VD", "T&E"),
        ("PieceRef", "Inv 12/3"): ("Facture 12/3", "Facture 123"),
        ("EcritureLib", "A-B"): ("AB", "AB"),
        ("JournalLib", "A-B"): ("A-B", "A-B"),
        ("EcritureLib", "VAT REPORT"): ("TVA ", "TVA "),
        ("PieceRef", "FX Valuation on"): ("FX Évaluation", "FX Évaluation sur"),
    }
    posted = [
        line(**{LABEL_SOURCES[target]: label}) for target, label in current_and_legacy
    ]
    data_dir = write_books(tmp_path, gl_posted=posted)
    current, legacy = (
        {
            (row.target, row.label): row.rewritten
            for row in translate(spark, data_dir).collect()
        }
        for translate in (translate_builtin_vocabulary, translate_legacy_vocabulary)
    )
    assert {
        key: (current[key], legacy[key]) for key in current_and_legacy
    } == current_and_legacy
    assert "vocabulary is partial" in caplog.text
