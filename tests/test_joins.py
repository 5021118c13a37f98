"""Tests that join operators match standard joins and spread skewed keys across partitions."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    nullifzero,
    spark_partition_id,
    when,
    xxhash64,
)

from grandlivre.operators import joins
from grandlivre.operators.joins import (
    left_join_salting_nulls,
    keyed_join,
    compute_salt,
    replicate_for_salts,
    split_by_match,
    tiled_join,
    with_group_aggregates,
)
from grandlivre.operators.lookups import with_vendor_columns_adaptive, vendor_columns
from tests.helpers import get_final_plan, collect_row_counts, values


def make_skewed_df(spark, num_rows, payload_col):
    """Return a DataFrame in which about a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 500)
    ids_df = spark.range(num_rows, numPartitions=8)
    return ids_df.select(key.alias("key"), xxhash64("id").alias(payload_col))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_join_to_aggregate_splits_skewed_partition(spark, configure):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = make_skewed_df(spark, 9000, "payload")
    joined_df = keyed_join(df, df.groupBy("key").count(), "key")
    assert "skew=true" in get_final_plan(joined_df)
    assert joined_df.count() == 9000


@pytest.mark.usefixtures("as_on_a_cluster")
def test_null_join_keys_are_salted_and_stay_unmatched(spark):
    df = make_skewed_df(spark, 3000, "payload").withColumn("key", nullifzero("key"))
    lookup_df = spark.range(500).select(
        col("id").alias("key"), col("id").alias("found")
    )
    joined_df = left_join_salting_nulls(df, lookup_df, "key", ["payload"])
    assert collect_row_counts(joined_df) == collect_row_counts(
        df.withColumn("found", col("key"))
    )
    assert (
        max(values(joined_df.groupBy(spark_partition_id()).count(), "count")) < 3000 / 5
    )


def test_salting_distributes_skewed_group_without_aqe(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    df = make_skewed_df(spark, 9000, "payload")
    with_counts_df = with_group_aggregates(
        df, ["key"], count("*").alias("count"), salt_by="payload"
    )
    assert collect_row_counts(with_counts_df) == collect_row_counts(
        df.join(df.groupBy("key").count(), "key")
    )
    assert (
        max(values(with_counts_df.groupBy(spark_partition_id()).count(), "count"))
        < 9000 / 5
    )


def test_lookup_row_is_replicated_only_for_salts_used_by_its_key(spark):
    salted_df = make_skewed_df(spark, 3000, "payload").select(
        "*", compute_salt("payload")
    )
    replicated_df = replicate_for_salts(
        spark.range(-5, 400).toDF("key"), salted_df, "key"
    )
    assert collect_row_counts(replicated_df) == collect_row_counts(
        salted_df.filter("key < 400").select("key", "salt").distinct()
    )


def test_tiled_join_matches_inner_join_and_distributes_skewed_key(spark):
    left_df = make_skewed_df(spark, 300, "a")
    right_df = make_skewed_df(spark, 240, "b")
    joined_df = tiled_join(left_df, right_df, ["key"], tile_rows=10)
    assert collect_row_counts(joined_df) == collect_row_counts(
        left_df.join(right_df, "key")
    )
    partition_sizes = values(joined_df.groupBy(spark_partition_id()).count(), "count")
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_split_by_match_preserves_all_rows_and_matches(spark):
    df = make_skewed_df(spark, 3000, "payload").withColumn("key", nullifzero("key"))
    matching_df = df.filter("key IS NULL OR key < 70")
    candidates_df, unmatched_df = split_by_match(df, matching_df, "key")
    assert collect_row_counts(candidates_df) == collect_row_counts(matching_df)
    assert collect_row_counts(unmatched_df) == collect_row_counts(
        df.filter("key >= 70")
    )


def test_vendor_lookup_above_broadcast_limit_handles_bitmap_collisions(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "_BITMAP_WORDS", 2)
    df = make_skewed_df(spark, 3000, "amount").withColumn(
        "offset_acct", nullifzero("key")
    )
    vendors_df = spark.range(70).select("id", F.hex("id"))
    assert collect_row_counts(
        with_vendor_columns_adaptive(df, vendors_df)
    ) == collect_row_counts(vendor_columns(df, vendors_df))
