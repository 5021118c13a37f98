"""Tests for fuzzy matching of synthetic vendor names with shared trade and legal-form suffixes."""

import random

from pyspark.sql.functions import levenshtein

from grandlivre.operators import edit_distance
from grandlivre.plans.vendors.identities import find_similar_name_pairs
from tests.helpers import get_final_plan, make_df, collect_row_counts


def test_finds_all_pairs_when_buckets_are_split_repeatedly(spark, monkeypatch):
    rng = random.Random(7)

    def add_typo(name):
        pos = rng.randrange(len(name) + 1)
        return name[:pos] + rng.choice(["", "A", "É"]) + name[pos + rng.randrange(2) :]

    names = [
        "".join(rng.choices("ABCDÉ", k=rng.choice([5, 6]))) + "BOISSA"
        for _ in range(300)
    ]
    names += [*map(add_typo, names), *map(add_typo, map(add_typo, names))]
    vendors_df = make_df(
        spark, list(enumerate(names)), "vendor_no long, vendor_name string"
    )
    expected_df = (
        vendors_df.toDF("vendor_a", "name_a")
        .crossJoin(vendors_df.toDF("vendor_b", "name_b"))
        .withColumn("distance", levenshtein("name_a", "name_b"))
        .filter("vendor_a < vendor_b AND distance <= 2")
    )
    monkeypatch.setattr(edit_distance, "_PAIRS_PER_ROW", 2)
    result_df = find_similar_name_pairs(vendors_df)
    assert collect_row_counts(result_df) == collect_row_counts(
        expected_df, *result_df.columns
    )


def test_bucketed_row_count_scales_linearly_with_name_count(spark):
    rng = random.Random(11)
    syllables = [
        consonant + vowel for consonant in "BDGKLMNPRSTVZ" for vowel in "AEIOU"
    ]
    suffixes = ["TRANSPORTSSARL", "MAÇONNERIESA", "IMPRIMERIEEURL"]

    def measure_rows_per_name(count):
        names = {
            "".join(rng.choices(syllables, k=4)) + rng.choice(suffixes)
            for _ in range(count)
        }
        names_df = make_df(spark, [(name,) for name in names], "name string")
        left_df, right_df = edit_distance._assign_buckets(
            names_df, names_df, 2, range(3)
        )
        return (left_df.count() + right_df.count()) / len(names)

    assert measure_rows_per_name(3000) <= measure_rows_per_name(300) <= 15


def test_finds_all_pairs_when_serial_numbers_cause_oversized_buckets(
    spark, monkeypatch
):
    names = [(f"AGENCE{number:b}SA",) for number in range(400)] + [
        ("",),
        ("É",),
        (None,),
    ]
    names_df = make_df(spark, names, "text string")
    expected_df = (
        names_df.crossJoin(names_df.toDF("other"))
        .withColumn("distance", levenshtein("text", "other"))
        .filter("distance <= 2")
    )
    monkeypatch.setattr(edit_distance, "_PAIRS_PER_ROW", 2)
    assert collect_row_counts(
        edit_distance.close_matches(names_df, names_df, 2)
    ) == collect_row_counts(expected_df)


def test_bitmask_filter_runs_before_levenshtein(spark):
    names_df = make_df(spark, [("DUPONTSA",), ("DUPONDSA",)], "name string")
    plan = get_final_plan(edit_distance.close_pairs(names_df, 2))
    (join_node,) = (node for node in plan.splitlines() if "levenshtein" in node)
    assert 0 <= join_node.rfind("bit_count") < join_node.find("levenshtein")
