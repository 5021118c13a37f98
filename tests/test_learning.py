"""Tests that model suggestions are accurate on holdout data and free of label leakage."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import col, desc, when

from grandlivre.functions.rewrite import Rule
from grandlivre.operators import classifier
from grandlivre.plans.learning import suggestions
from grandlivre.plans.learning.anomalies import rank_anomalous_documents
from grandlivre.plans.learning.proposals import (
    evaluate_holdout_precision,
    collect_known_translations,
    propose_rewrite_rules,
)
from grandlivre.plans.wording.translation import find_unchanged_texts
from grandlivre.schemas import LABEL_RULES
from grandlivre.sinks.publishing import read_published
from grandlivre.sources.books import Books
from tests.helpers import make_df, line, collect_row_counts, values, write_books


@pytest.mark.parametrize(
    ("job", "subject", "gaps"),
    [
        (suggestions.suggest_account_prefix, "prefix", "unmapped"),
        (suggestions.suggest_document_type, "type", "untyped"),
    ],
)
def test_suggestions_beat_majority_class_baseline(
    spark, awkward_dir, tmp_path, job, subject, gaps
):
    label_col = f"known_{subject}"
    prediction_col = f"suggested_{subject}"
    rows = job(spark, awkward_dir, str(tmp_path)).collect()
    holdout_rows = [row for row in rows if row.held_out]
    correct_count = sum(row[label_col] == row[prediction_col] for row in holdout_rows)
    majority_count = max(Counter(row[label_col] for row in holdout_rows).values())

    assert len(holdout_rows) >= 50
    assert (correct_count - majority_count) / len(holdout_rows) >= 0.4
    assert all(
        row.held_out == (row[label_col] is not None and row[0] % 5 == 0) for row in rows
    )
    assert {row[prediction_col] for row in rows} <= {
        row[label_col] for row in rows if not row.held_out
    }
    assert all(0 <= row.confidence <= 1 for row in rows)
    metrics = read_published(spark, f"{tmp_path}/accuracy").first()
    assert metrics == (
        len(holdout_rows),
        pytest.approx(correct_count / len(holdout_rows)),
    )
    published_df = read_published(spark, f"{tmp_path}/{gaps}")
    assert collect_row_counts(published_df) == Counter(
        tuple(row) for row in rows if row[label_col] is None
    )


def test_holdout_labels_do_not_leak_into_training(spark, sample_dir):
    posted_df = Books(spark, sample_dir).posted
    corrupted_type = when(col("doc_number") % 5 == 0, "ZZ").otherwise(col("doc_type"))
    baseline_result, corrupted_result = (
        collect_row_counts(
            suggestions.predict_document_types(df),
            "doc_number",
            "suggested_type",
            "confidence",
        )
        for df in (
            posted_df,
            posted_df.withColumn("doc_type", corrupted_type).repartition(3),
        )
    )
    assert baseline_result == corrupted_result


def test_predictions_are_null_without_training_documents(spark):
    posted_df = make_df(
        spark, [line(5), line(6, None, doc_type=None, text=None), line(None)]
    )
    assert set(collect_row_counts(suggestions.predict_document_types(posted_df))) == {
        (5, "GJ", True, None, None),
        (6, None, False, None, None),
    }


def test_rare_feature_influences_predictions(books_of):
    def make_account_lines(account, rare_text):
        return [line(gl_account=account)] * 99 + [
            line(gl_account=account, text=rare_text)
        ]

    books = books_of(
        gl_posted=make_account_lines(1, "Eau")
        + make_account_lines(2, "Gaz")
        + make_account_lines(3, "Eau")
        + make_account_lines(4, "Gaz"),
        account_map=[(1, 1, 601, ""), (2, 2, 602, "")],
    )
    predictions_df = suggestions.predict_account_prefixes(
        books.posted, books.accounts
    ).orderBy("gl_account")
    assert values(predictions_df, "suggested_prefix") == [601, 602, 601, 602]


def test_model_exceeding_max_weights_is_rejected(spark, monkeypatch):
    monkeypatch.setattr(classifier, "MAX_WEIGHTS", 2)
    with pytest.raises(ValueError, match="more than 2 weights"):
        suggestions.predict_document_types(make_df(spark, [line(1)]))


def test_language_detection_meets_holdout_accuracy_threshold(spark, awkward_dir):
    rows = suggestions.label_language(spark, awkward_dir).collect()
    holdout_rows = [row for row in rows if row.held_out]
    texts = values(Books(spark, awkward_dir).posted.dropna(subset="text"), "text")
    assert len(holdout_rows) >= 50
    assert sum(row.language == row.known_language for row in holdout_rows) >= 0.8 * len(
        holdout_rows
    )
    assert all((row.french_score >= 0.5) == (row.language == "fr") for row in rows)
    assert Counter(row.label for row in rows) == Counter(
        {text.upper() for text in texts}
        | {row.label for row in rows if row.known_language}
    )


def test_injected_anomalies_rank_highest_in_their_journal(books_of):
    normal_lines = [
        line(number, f"{20 + number % 50}.00") for number in range(100, 300)
    ]
    other_journal_lines = [
        line(number, "5000000.00", doc_type="BQ") for number in range(300, 400)
    ]
    anomalous_lines = [
        line(1, gl_account=700),
        line(2, "5000000.00"),
        line(3, entry_date=date(2019, 12, 1)),
        line(4, text="Cadeau"),
    ]
    lines_with_nulls = [
        line(None),
        line(5, doc_type=None, text=None, gl_account=None, posting_date=None),
    ]
    books = books_of(
        gl_posted=normal_lines
        + other_journal_lines
        + anomalous_lines
        + lines_with_nulls,
        account_map=[(1, 600, 613, ""), (2, 700, 707, "")],
    )
    ranked_rows = rank_anomalous_documents(books.lines, books.accounts).collect()
    journal_rows = sorted(
        (row for row in ranked_rows if row.doc_type == "GJ"), key=lambda row: row.place
    )
    reasons = {row.doc_number: row.reason for row in journal_rows[:4]}
    assert reasons == {1: "account", 2: "amount", 3: "dates", 4: "wording"}
    assert [row.place for row in journal_rows] == list(range(1, 205))
    assert len(ranked_rows) == 305
    assert {row.doc_number for row in ranked_rows if row.score > 0} == {1, 2, 3, 4}


def test_rules_are_proposed_from_known_phrases_and_from_learned_words(spark, tmp_path):
    translations = {
        "Red door": "Porte rouge",
        "Red roof": "Toit rouge",
        "Green door": "Porte verte",
    }
    rules = [
        (seq, "current", "EcritureLib", 1, "literal", *pair)
        for seq, pair in enumerate(translations.items())
    ]
    texts = [
        "RED DOOR",
        "green roof 12",
        "Red door",
        "Porte verte",
        "Blue moon",
        "",
        None,
    ]
    data_dir = write_books(
        tmp_path,
        gl_posted=[line(text=text) for text in [*texts * 5, "red roof"]],
        label_rules=rules,
        header_map=[(1, "Green house", "Maison verte"), (2, "Green roof", "GJ")],
    )
    assert set(
        collect_row_counts(
            propose_rewrite_rules(spark, data_dir), "pattern", "replacement", "basis"
        )
    ) == {
        ("RED DOOR", "PORTE ROUGE", "phrase"),
        ("green", "verte", "word"),
        ("roof", "toit", "word"),
    }


def test_learned_word_translations_meet_holdout_precision_threshold(spark, sample_dir):
    books = Books(spark, sample_dir)
    translations_df = collect_known_translations(books.read(LABEL_RULES), books.headers)
    metrics = evaluate_holdout_precision(translations_df).first()
    assert metrics.words >= 20
    assert metrics.precision >= 0.7


def test_proposed_rules_reduce_untranslated_lines(spark, sample_dir):
    books = Books(spark, sample_dir)
    rules = books.rules().of("EcritureLib")
    proposals = (
        propose_rewrite_rules(spark, sample_dir).orderBy(desc("words")).collect()
    )
    proposed_rules = [
        Rule(0, "literal", row.pattern, row.replacement) for row in proposals
    ]
    untranslated_before = sum(
        values(find_unchanged_texts(books.posted, rules), "lines")
    )
    untranslated_after = sum(
        values(find_unchanged_texts(books.posted, [*rules, *proposed_rules]), "lines")
    )
    assert untranslated_after < 0.85 * untranslated_before
