"""Exact edit-distance joins that avoid comparing all pairs.

If a text is split into ``max_edits + 1`` segments, at least one is unchanged by the edits and stays
near its original position (Li et al., "Pass-Join", 2011). Segments therefore serve as blocking
keys: texts are compared only within a segment's bucket. This holds for any segment boundaries, so
they are chosen to make every segment selective: a common substring, such as a business type and
legal form, never forms a segment by itself. Buckets that are still skewed are split again on the
remaining text, since removing a matching segment does not increase the edit distance.

Each split multiplies the rows to shuffle. Two bitmasks per text cheaply prune most pairs in a
bucket, so only large buckets are worth splitting.
"""

from __future__ import annotations

import json
import sys
from collections import Counter
from collections.abc import Iterable
from functools import cache

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_prepend,
    bit_count,
    call_function,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    explode_outer,
    from_json,
    get,
    length,
    levenshtein,
    lit,
    octet_length,
    pmod,
    split,
    substr,
    transform,
    udf,
    when,
    xxhash64,
    zip_with,
)

from grandlivre.operators.evaluation import ensure_parallelism
from grandlivre.operators.joins import MAX_BROADCAST_BYTES, broadcast_if_small
from grandlivre.workspace import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of pair comparisons, with mask prefiltering, that cost as much as shuffling one row.
_PAIRS_PER_ROW = 128
_COUNT_SAMPLING_FACTOR = 4
_ROW_OVERHEAD_BYTES = 56
# Approximate sample size and number of candidate positions for choosing a bucket's segment bounds.
_SAMPLED_PER_BUCKET = 500
_MAX_SPLIT_CANDIDATES = 32

# Maps a length difference (this text minus its match) to the (segment, shift) pairs to probe.
type Cuts = dict[int, list[tuple[int, int]]]


def close_pairs(texts: DataFrame, max_edits: int) -> DataFrame:
    """Self-join a column of distinct texts on edit distance.

    Return (``text``, ``other``, ``distance``) for each unordered pair within ``max_edits``.
    """
    text, other = col("text"), col("other")
    texts = _with_masks(texts)
    candidates = _candidates(texts, texts, max_edits, range(max_edits + 1))
    is_canonical_order = (length(text) < length(other)) | (text < other)
    return _verify_candidates(candidates, is_canonical_order, max_edits)


def close_matches(texts: DataFrame, others: DataFrame, max_edits: int) -> DataFrame:
    """Join two columns of texts on edit distance. Pass the larger input first.

    Return (``text``, ``other``, ``distance``) for each pair within ``max_edits``.
    """
    texts = _with_masks(texts)
    others = _with_masks(others)
    candidates = _candidates(texts, others, max_edits, range(-max_edits, max_edits + 1))
    return _verify_candidates(candidates, lit(True), max_edits)


def _with_masks(texts: DataFrame) -> DataFrame:
    """Return each non-null ``text`` with parity bitmasks of its ``letters`` and ``bigrams``.

    Each character or bigram toggles one bit, so shared content of any length cancels out when two
    masks are XORed. One edit flips at most two bits of ``letters`` and four of ``bigrams``.
    """

    def toggle_bit(mask: Column, position: Column) -> Column:
        return mask.bitwiseXOR(
            call_function("shiftleft", lit(1).cast("long"), position)
        )

    char_codes = transform(split("text", ""), lambda char: F.ascii(char))
    prev_codes = array_prepend(char_codes, 0)
    next_codes = array_append(char_codes, 0)
    bigrams = zip_with(prev_codes, next_codes, lambda x, y: F.hash(x, y))
    empty_mask = lit(0).cast("long")
    return materialize(
        ensure_parallelism(texts.toDF("text").dropna()).select(
            "text",
            aggregate(char_codes, empty_mask, toggle_bit).alias("letters"),
            aggregate(bigrams, empty_mask, toggle_bit).alias("bigrams"),
        )
    )


def _verify_candidates(
    candidates: DataFrame, pair_filter: Column, max_edits: int
) -> DataFrame:
    distance = levenshtein("text", "other", max_edits)
    # Use one predicate, cheapest check first: Spark would push a later filter ahead of the masks.
    matches = candidates.filter(
        _passes_mask_filter(max_edits) & pair_filter & (distance >= 0)
    )
    return matches.select("text", "other").distinct().withColumn("distance", distance)


def _passes_mask_filter(max_edits: int) -> Column:
    letter_distance, bigram_distance = (
        bit_count(col(mask).bitwiseXOR(col(f"other_{mask}")))
        for mask in ("letters", "bigrams")
    )
    return (letter_distance <= 2 * max_edits) & (bigram_distance <= 4 * max_edits)


def _candidates(
    texts: DataFrame, others: DataFrame, max_edits: int, length_diffs: Iterable[int]
) -> DataFrame:
    left, right = _assign_buckets(texts, others, max_edits, length_diffs)
    right_renamed = right.select("bucket", "text", "letters", "bigrams").toDF(
        "bucket", "other", "other_letters", "other_bigrams"
    )
    # Spark underestimates exploded inputs, so choose the join strategy from the measured size.
    (size_bytes,) = right_renamed.agg(
        F.sum(octet_length("other") + _ROW_OVERHEAD_BYTES)
    ).first()
    strategy = "broadcast" if (size_bytes or 0) <= MAX_BROADCAST_BYTES else "merge"
    return left.join(right_renamed.hint(strategy), "bucket")


def _assign_buckets(
    texts: DataFrame, others: DataFrame, max_edits: int, length_diffs: Iterable[int]
) -> tuple[DataFrame, DataFrame]:
    """Expand both sides to (``text``, ``bucket``) rows so that every matching pair shares a bucket.

    The first column of each input holds the text; other columns are passed through.
    """
    segments = range(max_edits + 1)
    unshifted = {0: [(segment, 0) for segment in segments]}
    # At least one unchanged segment i is preceded by at most i edits, which bounds its shift.
    probes = {
        length_diff: [
            (segment, shift)
            for segment in segments
            for shift in range(-segment, segment + 1)
            if abs(length_diff - shift) <= max_edits - segment
        ]
        for length_diff in length_diffs
    }
    left = _bucket_by_length(texts, unshifted)
    right = _bucket_by_length(others, probes)
    to_split = left.groupBy("bucket").agg(F.count("*").alias("size"))
    while True:
        bounds = broadcast_if_small(
            materialize(_compute_segment_bounds(left, to_split, max_edits))
        )
        left = _split_buckets(left.join(bounds, "bucket", "left"), unshifted, max_edits)
        right = _split_buckets(right.join(bounds, "bucket", "left"), probes, max_edits)
        to_split = materialize(_find_skewed_buckets(left, right, max_edits))
        if to_split.isEmpty():
            return left, right


def _bucket_by_length(texts: DataFrame, cuts: Cuts) -> DataFrame:
    """Assign each text to one bucket for every length that a match could have."""
    return (
        texts.toDF("text", *texts.columns[1:])
        .withColumn("extra", explode(lit(list(cuts))))
        .withColumn("bucket", xxhash64(length("text") - col("extra")))
        .withColumn("rest", col("text"))
    )


def _compute_segment_bounds(
    left: DataFrame, buckets: DataFrame, max_edits: int
) -> DataFrame:
    """Compute segment boundaries (``edges``) from a sample of each bucket, given its ``size``.

    Sampling only affects bucket assignment: every match is found regardless of the boundaries.
    """
    bounds_udf = udf(_best_segment_bounds, "array<int>", useArrow=False)
    return (
        left.join(broadcast_if_small(buckets), "bucket")
        .filter(pmod(xxhash64("bucket", "text"), col("size")) < _SAMPLED_PER_BUCKET)
        .groupBy("bucket")
        .agg(bounds_udf(collect_list("rest"), lit(max_edits)).alias("edges"))
    )


def _best_segment_bounds(texts: list[str], cuts: int) -> list[int]:
    """Return the boundaries that minimise segment collisions among equal-length texts.

    The result holds the start offset, ``cuts`` split points and the end offset.
    """
    steps = max(_MAX_SPLIT_CANDIDATES, cuts + 1)
    offsets = sorted({len(texts[0]) * step // steps for step in range(steps + 1)})

    @cache
    def segment_cost(start: int, end: int) -> float:
        counts = Counter(text[start:end] for text in texts).values()
        # Break ties in favour of equal-length segments, the safest default.
        return sum(count * (count - 1) for count in counts) + 1 / (1 + end - start)

    def total_cost(bounds: list[int]) -> float:
        return sum(map(segment_cost, bounds, bounds[1:]))

    best = [[0, end] for end in offsets]
    for _ in range(cuts):
        best = [
            min(([*b, end] for b in best if b[-1] <= end), key=total_cost)
            for end in offsets
        ]
    return best[-1]


def _split_buckets(rows: DataFrame, cuts: Cuts, max_edits: int) -> DataFrame:
    """Explode rows in buckets that have ``edges`` into one sub-bucket per (segment, shift) probe.

    Each probe removes a shifted segment from ``rest``, using the boundaries of a match that is
    ``extra`` characters shorter. Other rows keep their bucket permanently and get a null ``rest``.
    """
    spec = json.dumps([cuts.get(diff, []) for diff in range(-max_edits, max_edits + 1)])
    probes = get(
        from_json(lit(spec), "array<array<array<int>>>"), col("extra") + max_edits
    )
    remainder = col("rest")
    is_final = col("cut").isNull()
    segment, shift = (col("cut")[i] for i in range(2))
    start, end = (get("edges", i) + shift for i in (segment, segment + 1))
    sub_bucket = xxhash64("bucket", segment, substr(remainder, start + 1, end - start))
    return (
        rows.withColumn("cut", explode_outer(when(col("edges").isNotNull(), probes)))
        .filter(
            is_final
            | ((start >= 0) & (end <= get("edges", max_edits + 1) + col("extra")))
        )
        .withColumn("bucket", when(is_final, col("bucket")).otherwise(sub_bucket))
        .withColumn(
            "rest", concat(F.left(remainder, start), substr(remainder, end + 1))
        )
        .drop("edges", "cut")
    )


def _find_skewed_buckets(
    left: DataFrame, right: DataFrame, max_edits: int
) -> DataFrame:
    """Return new buckets that cost more to compare than to split and have enough text to split.

    Their ``size`` is estimated from a sample, which affects bucket assignment but not the matches.
    """
    sides = left.withColumn("is_left", lit(True)).union(
        right.withColumn("is_left", lit(False))
    )
    sample = sides.filter(
        col("rest").isNotNull() & (F.hash("text") % _COUNT_SAMPLING_FACTOR == 0)
    )
    size = count_if("is_left") * _COUNT_SAMPLING_FACTOR
    num_pairs = count_if("is_left").cast("double") * count_if(~col("is_left"))
    num_new_rows = F.count("*") * (max_edits + 1) ** 2 / 2
    can_split = F.min(length("rest") - col("extra")) > max_edits
    is_skewed = can_split & (
        num_pairs * _COUNT_SAMPLING_FACTOR > num_new_rows * _PAIRS_PER_ROW
    )
    buckets = sample.groupBy("bucket").agg(
        size.alias("size"), is_skewed.alias("is_crowded")
    )
    return buckets.filter("is_crowded").drop("is_crowded")
