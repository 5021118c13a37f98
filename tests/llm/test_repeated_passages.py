"""Test passage deduplication against a brute-force index of all word n-grams."""

import random
from collections import Counter

import pytest

from grandlivre.llm.repeated_passages import (
    PassageConfig,
    cut_repeated_passages,
    find_repeated_passages,
    remove_repeated_passages,
)
from tests.helpers import get_final_plan, collect_row_counts
from tests.llm.corpus import (
    documents,
    generate_words,
    generate_prose,
    with_conflicting_columns,
)


def brute_force_passage_removal(rows, window_size):
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    min_doc_ids = {}

    def get_ngrams(doc_id, words):
        starts = range(len(words) - window_size + 1 if doc_id is not None else 0)
        return [tuple(words[i : i + window_size]) for i in starts]

    for doc_id, words in tokenized:
        for ngram in get_ngrams(doc_id, words):
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    results = Counter()
    for doc_id, words in tokenized:
        starts = [
            i
            for i, ngram in enumerate(get_ngrams(doc_id, words))
            if min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            i + offset for i in starts for offset in range(window_size)
        }
        remaining_words = tuple(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results[doc_id, len(words), len(removed_positions), remaining_words] += 1
    return results


def run_passage_removal(spark, rows, settings):
    return Counter(
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            tuple((row.text or "").encode().split()),
        )
        for row in remove_repeated_passages(documents(spark, rows), settings).collect()
    )


def test_edge_cases_match_brute_force(spark):
    passage = generate_words(120, "passage")
    texts = [" ".join(passage[:70]), " ".join(passage[40:]), "\n\t".join(passage)]
    texts += [
        f"{generate_prose(20, size)} {' '.join(passage[:size])} end"
        for size in (49, 50, 51)
    ]
    texts += [" ".join(passage).upper(), None, "", "la " * 300, "la " * 50, "la " * 49]
    texts += [
        generate_prose(60, "twice") + " " + generate_prose(60, "twice"),
        ("w" * 9000 + " ") * 51,
    ] * 2
    texts += [
        generate_prose(40_000, "long"),
        "New opening. " + generate_prose(39_000, "long"),
    ]
    rows = list(enumerate(texts, start=-3))
    rows += [
        rows[0],
        (None, texts[2]),
        (99, texts[2]),
        (99, generate_prose(130, "other text")),
    ]
    assert run_passage_removal(
        spark, rows, PassageConfig()
    ) == brute_force_passage_removal(rows, 50)


@pytest.mark.parametrize(
    "settings",
    [PassageConfig(7, 3, 4000), PassageConfig(9, 2, 40), PassageConfig(6, 6, 24)],
)
def test_small_vocabulary_with_skewed_shards_matches_brute_force(spark, settings):
    rng = random.Random(1)
    rows = [
        (doc_id, " ".join(rng.choices(["a", "b", "ab"], k=40))) for doc_id in range(60)
    ]
    assert run_passage_removal(spark, rows, settings) == brute_force_passage_removal(
        rows, settings.window_words
    )


def test_preserves_whitespace_and_other_columns(spark):
    rows = [(1, "a b c"), (2, " x\n\ny a b\tc  z\n"), (3, "a b c"), (4, None), (5, " ")]
    docs = with_conflicting_columns(
        documents(spark, rows), "cuts", "text_hash", "n_words"
    )
    deduplicated = cut_repeated_passages(docs, PassageConfig(3, 2))
    assert deduplicated.columns == docs.columns
    expected = {1: "a b c", 2: " x\n\ny z\n", 4: None, 5: " "}
    assert collect_row_counts(deduplicated, "doc_id", "text") == Counter(
        expected.items()
    )


def test_occurrences_reference_first_document_containing_passage(spark):
    docs = documents(spark, [(1, "x a b c"), (2, "a b c y a b c")])
    occurrences = find_repeated_passages(docs, PassageConfig(3, 2)).drop("text_hash")
    assert collect_row_counts(occurrences) == Counter(
        [(1, 1, 4, 1), (2, 0, 3, 1), (2, 4, 7, 1)]
    )


def test_texts_are_shuffled_once(spark, as_on_a_cluster):
    docs = documents(spark, [(1, "x a b c"), (2, "a b c y")])
    plan = get_final_plan(remove_repeated_passages(docs, PassageConfig(3, 2)))
    assert "ReusedExchange [doc_id" in plan


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
