"""Trigram similarity self-join using MinHash LSH, with exact verification of candidate pairs."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    arrow_udf,
    bit_count,
    call_function,
    ceil,
    col,
    explode,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    transform,
    xxhash64,
)

from grandlivre.functions.text import character_ngrams
from grandlivre.operators.evaluation import computed_once, ensure_parallelism
from grandlivre.operators.joins import keyed_join, tiled_join
from grandlivre.workspace import materialize

# Assumed similarity of unrelated texts; an LSH bucket should hold about one such false positive.
_UNRELATED_SIMILARITY = 0.25


def similar_pairs(
    texts: DataFrame, threshold: float, miss_rate: float = 0.005
) -> DataFrame:
    """Find pairs (``text``, ``other``, ``similarity``) with Jaccard similarity >= ``threshold``.

    ``texts`` is a single column of distinct strings. ``miss_rate`` is the false negative rate at
    the threshold; more similar pairs are missed less often. The length and number of bands scale
    with the input size, which keeps random collisions from growing quadratically.
    """
    texts = materialize(texts.toDF("text")).filter(length("text") >= 3)
    band_length = max(
        4, math.ceil(math.log(texts.count() + 1, 1 / _UNRELATED_SIMILARITY))
    )
    num_bands = math.ceil(-math.log(miss_rate) / threshold**band_length)
    hashes = transform(
        character_ngrams(col("text"), 3), lambda trigram: xxhash64(trigram)
    )
    signatures = materialize(
        ensure_parallelism(texts)
        .withColumns(
            {"id": monotonically_increasing_id(), "hashes": array_distinct(hashes)}
        )
        .withColumn("bits", _parity_bits("hashes"))
        .withColumn("keys", _band_keys(col("hashes"), num_bands, band_length))
    )

    def select_join_side(alias: str) -> DataFrame:
        return signatures.select("id", struct("text", "hashes")).toDF(
            f"{alias}_id", alias
        )

    a = col("a")
    b = col("b")
    num_shared = col("shared")
    return (
        _candidates(signatures, threshold)
        .transform(keyed_join, select_join_side("a").hint("merge"), "a_id")
        .transform(keyed_join, select_join_side("b").hint("merge"), "b_id")
        .transform(computed_once, "shared", size(array_intersect(a.hashes, b.hashes)))
        .select(
            least(a.text, b.text).alias("text"),
            greatest(a.text, b.text).alias("other"),
            (num_shared / (size(a.hashes) + size(b.hashes) - num_shared)).alias(
                "similarity"
            ),
        )
        .filter(col("similarity") >= threshold)
    )


def _candidates(signatures: DataFrame, threshold: float) -> DataFrame:
    """Find ID pairs that share a band key, pruned by the Hamming distance of their parity bits.

    Each unshared trigram flips one bit, so the distance is a lower bound on their number.
    """
    buckets = signatures.select(explode("keys"), "id", size("hashes"), "bits")
    a, b = (
        buckets.toDF("key", f"{side}_id", f"{side}_size", f"{side}_bits")
        for side in "ab"
    )
    max_unshared = (col("a_size") + col("b_size")) * (1 - threshold) / (1 + threshold)
    return (
        tiled_join(a, b, ["key"])
        .filter(col("a_id") < col("b_id"))
        .filter(
            bit_count(col("a_bits").bitwiseXOR(col("b_bits"))) <= ceil(max_unshared)
        )
        .select("a_id", "b_id")
        .distinct()
    )


def _parity_bits(hashes_column: str) -> Column:
    def flip_bit(bits: Column, hash_value: Column) -> Column:
        bit_index = pmod(hash_value, lit(64)).cast("int")
        return bits.bitwiseXOR(
            call_function("shiftleft", lit(1).cast("long"), bit_index)
        )

    return aggregate(hashes_column, lit(0).cast("long"), flip_bit)


def _band_keys(hashes: Column, num_bands: int, band_length: int) -> Column:
    """Compute one LSH key per MinHash band. Requires non-empty arrays of 64-bit hashes."""
    rng = np.random.default_rng(seed=0)
    multipliers = rng.integers(2**64, size=(num_bands, band_length), dtype="u8") | 1

    def compute_band_keys(hash_sets: pa.Array) -> pa.Array:
        flat_hashes = hash_sets.flatten().to_numpy().view("u8")
        offsets = hash_sets.offsets.to_numpy()[:-1] - hash_sets.offsets[0].as_py()
        keys = np.zeros((len(hash_sets), num_bands), dtype="u8")
        for band, band_multipliers in enumerate(multipliers):
            for multiplier in band_multipliers:
                keys[:, band] += np.minimum.reduceat(flat_hashes * multiplier, offsets)
        return pa.ListArray.from_arrays(
            range(0, keys.size + 1, num_bands), keys.ravel().view("i8")
        )

    return arrow_udf(compute_band_keys, "array<bigint>")(hashes)
