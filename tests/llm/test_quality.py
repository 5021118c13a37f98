"""Test quality signals against reference counts and the label model against known accuracies."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from grandlivre.llm.label_model import fit_label_model
from grandlivre.llm.quality import quality_signals, score_quality
from grandlivre.llm.reports import quality_verdicts
from tests.helpers import get_final_plan, make_df, collect_row_counts
from tests.llm.corpus import documents, generate_prose, with_conflicting_columns

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_counts(text):
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(map(data.count, b"#*$%&|<>"))
    word_chars = len(b"".join(words).decode())
    return (
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_signals_match_reference_counts(spark):
    rng = np.random.default_rng(0)
    texts = [
        None,
        "",
        " \n\n \n",
        "a " * 8,
        "a " * 9,
        "𝔘\xa0é <#>\x0b|\r\nx\nx\nx\r\n\x1c\n\x1c",
    ]
    texts += [
        generate_prose(30_000, 1) + " " + generate_prose(20, 1),
        "a b c d e f g h ab c d e f g h i",
    ]
    texts += [" ".join(rng.choice(["a", "b", "a\n"], size)) for size in range(5, 90, 3)]
    rows = [*enumerate(texts), (None, "no id"), (4, texts[4])]
    docs = with_conflicting_columns(
        documents(spark, rows), "n_words", "quality", "length"
    )
    expected = Counter((doc_id, *reference_counts(text)) for doc_id, text in rows)
    assert collect_row_counts(score_quality(docs), "doc_id", *COUNT_COLUMNS) == expected


def test_accuracies_are_recovered_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracies = {"a": 0.95, "b": 0.85, "c": 0.7, "d": 0.55}
    true_labels = np.where(rng.random(8000) < 0.7, 1, -1)[:, None]
    votes = np.where(
        rng.random((8000, 4)) < [*accuracies.values()], true_labels, -true_labels
    )
    votes *= rng.random((8000, 4)) < 0.8
    votes_df = make_df(spark, votes.tolist(), "a int, b int, c int, d int")
    model = fit_label_model(votes_df, {rule: col(rule) for rule in accuracies})
    assert model.accuracies == pytest.approx(accuracies, abs=0.03)
    assert model.prior == pytest.approx(0.7, abs=0.03)


def test_single_failed_rule_does_not_reject_document(spark):
    texts = [generate_prose(200, seed) for seed in range(60)]
    texts += [
        generate_prose(200, "a").upper(),
        generate_prose(200, "b").replace(" ", "$$$ "),
    ]
    uppercase, symbol_heavy = (
        score_quality(documents(spark, enumerate(texts))).orderBy("doc_id").tail(2)
    )
    assert uppercase.votes.capitals == -1
    assert uppercase.quality > 0.5 > symbol_heavy.quality


def test_verdicts_agree_with_ground_truth_labels(spark, sample_dir):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet").withColumnRenamed(
        "quality", "good"
    )
    rows = quality_verdicts(spark, sample_dir).join(labels, "doc_id").collect()
    assert np.mean([row.kept == row.good for row in rows]) > 0.93
    assert not any(row.kept and row.base_failed for row in rows)


def test_signals_use_no_python_udfs(spark):
    plan = get_final_plan(
        documents(spark, [(1, "a")]).select(quality_signals(col("text")))
    )
    assert "Python" not in plan


def test_empty_table(spark):
    assert score_quality(documents(spark, [])).collect() == []
