"""Test MinHash near-duplicate detection against a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import count

from grandlivre.llm import minhash
from grandlivre.llm.minhash import (
    CirculantSigner,
    MinHash,
    drop_near_duplicates,
    near_duplicates,
)
from tests.helpers import make_df, collect_row_counts
from tests.llm.corpus import (
    documents,
    generate_words,
    generate_prose,
    with_conflicting_columns,
)


def brute_force_duplicates(rows):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        } - {()}

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    labels = {doc_id: doc_id for doc_id, _ in rows}
    for (id_a, a), (id_b, b) in combinations(shingle_sets, 2):
        if a and None not in (id_a, id_b) and 100 * len(a & b) >= 75 * len(a | b):
            min_label, max_label = sorted([labels[id_a], labels[id_b]])
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    return Counter(
        (doc_id, len(shingles), labels[doc_id], doc_id == labels[doc_id])
        for doc_id, shingles in shingle_sets
    )


def make_edge_case_rows():
    words = generate_words(400, "drift")
    texts = [" ".join(words[start : start + 104]) for start in range(0, 140, 14)]
    # Sets of 100, 75 and 74 shingles: the first two are exactly at the Jaccard threshold.
    texts += [" ".join(generate_words(size, "edge")) for size in (104, 79)]
    texts += [" ".join(generate_words(size, "short of it")) for size in (104, 78)]
    texts += [
        None,
        None,
        "",
        " \n",
        "Two words",
        "two\tWORDS ",
        "É a",
        "é a",
        "x " * 900,
        "x " * 5,
    ]
    texts += [generate_prose(30_000, "long"), generate_prose(29_000, "long")]
    texts += [
        f"{generate_prose(60, 'notice')} {generate_prose(size, size)}"
        for size in range(0, 40, 2)
    ]
    rows = list(enumerate(texts[::-1], start=-5))
    return rows + [
        rows[3],
        (None, "two words"),
        (900, "two words"),
        (900, "something else"),
    ]


@pytest.mark.parametrize(
    "settings",
    [MinHash(), MinHash(bands=1, rows=1, universe=1)],
    ids=["production", "all in one bucket"],
)
def test_matches_brute_force(spark, settings):
    rows = make_edge_case_rows()
    assert collect_row_counts(
        near_duplicates(documents(spark, rows), settings)
    ) == brute_force_duplicates(rows)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (2, generate_prose(99, 1)),
        (1, generate_prose(98, 1)),
        (1, generate_prose(98, 1)),
        (3, None),
        (None, "no id"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "kept", "text_hash", "node"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_row_counts(deduplicated_df, "doc_id", "kept") == Counter(
        (doc_id, "extra") for doc_id in (1, 3, None)
    )


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_shared_boilerplate_produces_no_cross_group_pairs(spark):
    rows = [
        (node, node, f"{generate_prose(60, 'notice')} {generate_prose(17, node)}")
        for node in range(300)
    ]
    rows += [
        (node, 300, f"{generate_prose(200, 'copied')} {node}")
        for node in range(300, 600)
    ]
    texts_df = make_df(spark, rows, "node long, group long, text string")
    assert (
        minhash._pairs_across_groups(texts_df, MinHash()).agg(count("*")).first()[0]
        == 0
    )


def test_signature_uses_circulant_shifts_and_estimates_jaccard_similarity():
    signer = CirculantSigner(MinHash(universe=4096))
    shingles = np.arange(400, dtype=np.uint64)
    indices = signer.scatter[:400]
    expected_signature = [
        np.roll(signer.rank, -shift)[indices].min() for shift in range(240)
    ]
    assert signer.signature(shingles).tolist() == expected_signature
    estimated_jaccard = (
        signer.signature(shingles) == signer.signature(shingles[:300])
    ).mean()
    assert estimated_jaccard == pytest.approx(0.75, abs=0.09)
