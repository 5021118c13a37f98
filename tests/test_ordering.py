"""Tests that partitioned running aggregates and ranks match window functions and handle skew."""

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    dense_rank,
    desc,
    lit,
    rank,
    spark_partition_id,
)

from grandlivre.operators import ordering
from grandlivre.operators.quantiles import exact_medians
from grandlivre.workspace import materialize
from tests.helpers import make_df, collect_row_counts, values

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture(scope="module")
def rows():
    """Return skewed rows: a third are identical, and most others have that account or null."""
    rng = random.Random(1)
    accounts = [1, 1, 1, None, None, 0, 2, 3]
    random_rows = [
        (rng.choice(accounts), rng.choice([None, *range(-20, 20)])) for _ in range(400)
    ]
    all_rows = [*random_rows, *[(1, 7)] * 200, (9, None)]
    rng.shuffle(all_rows)
    return all_rows


@pytest.fixture(scope="module")
def table(spark, rows):
    return make_df(spark, rows, "account long, value long").repartition(8)


@pytest.mark.parametrize(
    ("operator", "aggregate", "last_row"),
    [
        (ordering.running_sums, F.sum, 0),
        (ordering.running_maxima, F.max, 0),
        (ordering.preceding_maxima, F.max, -1),
    ],
)
def test_running_aggregates_match_window_functions(
    table, operator, aggregate, last_row
):
    order = asc_nulls_last("value")
    actual_df = operator(table, ["account"], [order], result=col("value"))
    window = Window.partitionBy("account").orderBy(order)
    expected_col = aggregate("value").over(
        window.rowsBetween(Window.unboundedPreceding, last_row)
    )
    assert collect_row_counts(actual_df) == collect_row_counts(
        table.withColumn("result", expected_col)
    )


def test_running_count_without_keys_numbers_all_rows(table, rows):
    numbered_df = ordering.running_sums(table, [], ["value"], place=lit(1))
    assert sorted(values(numbered_df, "place")) == list(range(1, len(rows) + 1))


def test_global_ranks_match_window_functions_and_are_sorted(table, rows):
    ranked_df = ordering.global_ranks(table, "account")
    global_window = Window.orderBy(asc_nulls_last("account"))
    expected_df = table.select(
        "*", dense_rank().over(global_window), rank().over(global_window)
    )
    assert collect_row_counts(ranked_df.drop("row_number")) == collect_row_counts(
        expected_df
    )
    assert [row.row_number for row in ranked_df.collect()] == list(
        range(1, len(rows) + 1)
    )


@pytest.mark.parametrize("input_partitions", [1, 8])
def test_duplicate_rows_are_split_across_partitions(table, rows, input_partitions):
    partitioned_df = ordering.partition_in_order(
        table.repartition(input_partitions), ["account", "value"]
    )
    partition_sizes = values(
        partitioned_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert max(partition_sizes) < len(rows) / 5


@pytest.mark.parametrize("hot", [50, None])
def test_skewed_document_is_split_across_partitions_and_stays_sorted(spark, hot):
    doc_numbers = [*range(300), *[hot] * 300, None]
    sorted_df = ordering.sort_entries(
        make_df(spark, [(n,) for n in doc_numbers], "doc_number long")
    )
    assert values(sorted_df, "doc_number") == sorted(
        doc_numbers, key=lambda n: (n is None, n)
    )
    assert (
        max(values(sorted_df.groupBy(spark_partition_id()).count(), "count"))
        < len(doc_numbers) / 4
    )


def test_range_partition_size_stays_bounded_for_large_ledger(spark):
    lines_df = spark.range(8_000_000).toDF("doc_number")
    partition_sizes_df = (
        ordering.partition_by_document(lines_df).groupBy(spark_partition_id()).count()
    )
    assert max(values(partition_sizes_df, "count")) < 700_000


def test_partitioning_is_independent_of_input_order(table):
    def collect_partition_assignments(input_order):
        input_df = materialize(table.repartition(1).sortWithinPartitions(input_order))
        partitioned_df = ordering.partition_in_order(input_df, ["account"])
        return collect_row_counts(
            partitioned_df.withColumn("partition", spark_partition_id())
        )

    assert collect_partition_assignments(asc("value")) == collect_partition_assignments(
        desc("value")
    )


def test_exact_medians_match_python_reference(table, rows):
    groups = {}
    for account, value in rows:
        if value is not None:
            groups.setdefault(account, []).append(value)
    expected = {account: statistics.median(group) for account, group in groups.items()}
    assert dict(exact_medians(table, ["account"], "value").collect()) == expected
