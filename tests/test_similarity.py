"""Tests for similarity joins against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations, groupby, product

import pytest

from grandlivre.operators import edit_distance
from grandlivre.operators.edit_distance import close_matches, close_pairs
from grandlivre.plans.wording.variety import similar_labels
from grandlivre.sources.books import Books
from tests.helpers import make_df, collect_row_counts, values


def edits(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            substitution_cost = prev_row[j] + (left_char != right_char)
            row.append(min(row[-1] + 1, prev_row[j + 1] + 1, substitution_cost))
    return row[-1]


def random_texts(seed, count, lengths, alphabet="aé🏺"):
    rng = random.Random(seed)
    return sorted(
        {"".join(rng.choices(alphabet, k=rng.choice(lengths))) for _ in range(count)}
    )


def make_names_df(spark, texts):
    return make_df(spark, [(text,) for text in texts], "name string")


@pytest.mark.parametrize(
    "texts",
    [
        random_texts(1, 250, range(10)),
        [f"{name}SARL" for name in random_texts(2, 400, [3, 4, 5], "abcdé🏺")],
    ],
    ids=["mixed", "common ending"],
)
def test_close_pairs_equals_brute_force_result(spark, texts):
    actual = Counter(
        (min(left, right), max(left, right), distance)
        for left, right, distance in close_pairs(
            make_names_df(spark, texts), 2
        ).collect()
    )
    all_pairs = (
        (left, right, edits(left, right)) for left, right in combinations(texts, 2)
    )
    assert actual == Counter(pair for pair in all_pairs if pair[2] <= 2)


def test_bucket_rows_and_candidate_pairs_stay_bounded_with_long_common_suffix(spark):
    names = [
        f"{stem}EMBALLAGESSARL"
        for stem in random_texts(5, 2000, [10], "ABCDEFGHIJKLMNOP")
    ]
    names_df = make_names_df(spark, names)
    left_df, right_df = edit_distance._assign_buckets(names_df, names_df, 2, range(3))
    assert left_df.count() + right_df.count() < 100 * len(names)
    assert left_df.join(right_df, "bucket").count() < 200 * len(names)


def test_close_matches_equals_brute_force_result(spark):
    left_texts = random_texts(3, 150, range(16))
    right_texts = random_texts(4, 60, range(16))
    all_pairs = (
        (left, right, edits(left, right))
        for left, right in product(left_texts, right_texts)
    )
    matches_df = close_matches(
        make_names_df(spark, left_texts), make_names_df(spark, right_texts), 4
    )
    assert collect_row_counts(matches_df) == Counter(
        pair for pair in all_pairs if pair[2] <= 4
    )


def test_similar_labels_has_no_false_positives_and_high_recall(spark, awkward_dir):
    def normalize(text):
        runs = groupby(text.upper(), str.isalpha)
        return " ".join("".join(run) for is_word, run in runs if is_word)

    labels = {
        normalize(text)
        for text in values(Books(spark, awkward_dir).posted, "text")
        if text
    }
    trigrams = {
        s: {s[i : i + 3] for i in range(len(s) - 2)}
        for s in sorted(labels)
        if len(s) >= 3
    }
    jaccard = {
        (a, b): len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b])
        for a, b in combinations(trigrams, 2)
        if not trigrams[a].isdisjoint(trigrams[b])
    }
    expected = Counter(
        (*pair, score) for pair, score in jaccard.items() if score >= 0.8
    )
    actual = collect_row_counts(similar_labels(spark, awkward_dir))
    assert actual <= expected
    assert len(actual) >= 0.95 * len(expected) > 0
