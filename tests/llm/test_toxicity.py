"""Test the string kernel against brute force and the toxicity classifier on held-out sentences.

The toxic sentences and their obfuscated spellings are synthetic test data.
"""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from grandlivre.llm.reports import toxicity_scores
from grandlivre.llm.string_kernel import SubsequenceKernel
from grandlivre.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from grandlivre.llm.toxicity_model import TrainingConfig
from tests.helpers import make_df, collect_row_counts, values
from tests.llm.corpus import (
    documents,
    generate_words,
    generate_prose,
    with_conflicting_columns,
)

INSULTS = ["idiot", "moron", "stupid", "worthless"]
LABEL_SCHEMA = "doc_id long, toxic int"
SMALL_TRAINING_CONFIG = TrainingConfig(landmarks=96, hard_words_per_pass=200)


def make_sentence(seed, insult=""):
    words = generate_words(10, seed)
    words.insert(random.Random(seed).randrange(10), insult)
    return " ".join(words) + "."


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, make_sentence(doc_id, "" if doc_id % 5 else INSULTS[doc_id % 4]))
        for doc_id in range(600)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(602)] + [
        (0, 1),
        (1, None),
        (None, 1),
    ]
    docs = documents(spark, [*rows, rows[0], (600, None), (601, "")])
    return train_toxicity(
        docs, make_df(spark, labels, LABEL_SCHEMA), SMALL_TRAINING_CONFIG
    )


def score_texts(spark, model, texts):
    scored = score_toxicity(documents(spark, enumerate(texts)), model)
    return np.array(values(scored.orderBy("doc_id"), "toxicity"))


def test_kernel_matches_enumerated_subsequences():
    def extract_features(word):
        weights, sum_squares = Counter(), 0
        for length in (3, 4):
            for indices in combinations(range(len(word) + 2), length):
                if (skipped := indices[-1] - indices[0] + 1 - length) <= 2:
                    weights["".join(f" {word} "[i] for i in indices)] += 0.7**skipped
                    sum_squares += 0.49**skipped
        return Counter(
            {key: value / sum_squares**0.5 for key, value in weights.items()}
        )

    kernel = SubsequenceKernel()
    words = ["a", "idiot", "idxiot", "banana", "été"]
    features = [extract_features(word) for word in words]
    expected = np.array(
        [[sum(a[key] * b[key] for key in a) for b in features] for a in features]
    )
    assert kernel.gram(words, words) == pytest.approx(expected)
    weighted_sums = kernel.weighted_sums(words, kernel.fold(words, [1, -2, 3, 4, 5]))
    assert weighted_sums == pytest.approx(expected @ [1, -2, 3, 4, 5], abs=1e-5)


def test_classifies_held_out_sentences(spark, model):
    toxic = [make_sentence(seed, INSULTS[seed % 4]) for seed in range(1000, 1100)]
    assert (score_texts(spark, model, toxic) >= 0.5).all()
    assert (
        score_texts(spark, model, [make_sentence(seed) for seed in range(2000, 2400)])
        < 0.5
    ).all()


def test_detects_obfuscated_insults(spark, model):
    obfuscated = [
        "i d i o t",
        "m.o.r.o.n",
        "STU-PID",
        "stuupid",
        "worthqless",
        "mor0on",
        "idiiot",
    ]
    obfuscated += ["bakomira,idiot/tesunope"]
    assert (
        score_texts(spark, model, [make_sentence(1, insult) for insult in obfuscated])
        >= 0.5
    ).all()


def test_detects_insult_at_end_of_long_text(spark, model):
    long_text = generate_prose(50_000, "long")
    texts = [long_text, long_text + " Idiot!", None, "", "1 2 .", "b" * 9999]
    clean_score, toxic_score, *edge_case_scores = score_texts(spark, model, texts)
    assert max(clean_score, *edge_case_scores) < 0.5 <= toxic_score
    assert min(edge_case_scores) > 0


def test_drop_toxic_preserves_clean_rows_and_columns(spark, model):
    rows = [(1, "ba ko"), (1, "ba ko"), (None, None), (2, "ba moron")]
    docs = with_conflicting_columns(documents(spark, rows), "toxicity")
    assert collect_row_counts(drop_toxic(docs, model)) == collect_row_counts(
        docs.filter("NOT doc_id <=> 2")
    )


def test_untrained_model_drops_no_rows(spark):
    docs = documents(spark, [(1, "idiot")])
    empty = documents(spark, [])
    untrained = train_toxicity(empty, make_df(spark, [], LABEL_SCHEMA))
    assert drop_toxic(docs, untrained).count() == 1
    assert drop_toxic(empty, untrained).count() == 0


def test_sample_corpus_held_out_accuracy_and_recall(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.001", "sf0.01")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    rows = (
        toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    assert np.mean([row.predicted == row.toxic for row in rows]) >= 0.95
    assert np.mean([row.predicted for row in rows if row.toxic]) >= 0.7
