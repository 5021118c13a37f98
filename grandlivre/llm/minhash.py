"""Near-duplicate document detection with circulant MinHash (Li and Li, "C-MinHash", 2022).

One permutation shuffles a document's shingles; a second, circularly shifted by one position per
coordinate, yields the whole signature. Signature bands define LSH buckets of candidates, and
every match is verified against the two documents' full shingle sets.

Buckets are never expanded into all pairs. Identical sets are deduplicated first. Each bucket member
is then compared with one pivot, which resolves near-duplicate groups of any size. Where a bucket
still holds several groups, a lossless prefix filter (Xiao et al., "Efficient Similarity Joins for
Near Duplicate Detection", 2008) generates the few remaining cross-group candidate pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    explode,
    floor,
    greatest,
    least,
    min_by,
    monotonically_increasing_id,
    row_number,
    struct,
    xxhash64,
)

from grandlivre.llm.columns import pack_row_struct
from grandlivre.llm.tasks import (
    as_bytes,
    cache_per_worker,
    slice_batches,
    make_sliced_udf,
)
from grandlivre.llm.words import Words, chain, rolling_reduce
from grandlivre.operators.graphs import connected_components
from grandlivre.operators.joins import (
    broadcast_if_small,
    keyed_join,
    compute_salt,
    replicate_for_salts,
    with_group_aggregates,
)
from grandlivre.workspace import materialize_as_table

_SHINGLES_PER_STEP = 512


@dataclass(frozen=True)
class MinHash:
    """Shingling, similarity threshold and LSH settings for near-duplicate detection.

    Two sets of similarity ``s`` share no bucket with probability ``(1 - s**rows)**bands``: with
    the defaults, two in a million at the threshold and five in a billion at 0.8.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 48
    rows: int = 5
    universe: int = 1 << 22
    seed: int = 0


class CirculantSigner:
    """Generates C-MinHash signatures from two random permutations."""

    def __init__(self, settings: MinHash) -> None:
        rng = np.random.default_rng(settings.seed)
        size = settings.bands * settings.rows
        self.scatter = rng.permutation(np.arange(settings.universe, dtype=np.int32))
        self.rank = rng.permutation(np.arange(settings.universe, dtype=np.int32))
        self._shifted = sliding_window_view(
            np.concatenate([self.rank, self.rank[:size]]), size
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum ``rank[scatter[shingle] + k]`` for each ``k``; indexes wrap around."""
        positions = self.scatter[
            (shingles % np.uint64(len(self.scatter))).astype(np.intp)
        ]
        min_ranks = np.full(self._shifted.shape[1], len(self.rank), np.int32)
        for start in range(0, len(positions), _SHINGLES_PER_STEP):
            ranks = self._shifted[positions[start : start + _SHINGLES_PER_STEP]]
            np.minimum(min_ranks, ranks.min(axis=0), out=min_ranks)
        return min_ranks


def near_duplicates(docs: DataFrame, settings: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    A document's shingles are its distinct n-grams of ``shingle_words`` words, with A-Z lower-cased;
    a shorter text is one shingle. ``component_id`` is the minimum id reachable through pairs whose
    Jaccard similarity is at least ``min_percent``, and only that document is ``kept``.

    A text without words never matches. Rows with the same id share a component. A row with a
    null id never matches, has a null component and is kept.

    Texts are never truncated. Other columns are ignored; empty input produces empty output.
    """
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    texts = texts.withColumn("text_hash", xxhash64("text"))
    sketches = materialize_as_table(_compute_sketches(texts, settings))
    valid_sketches = sketches.filter(
        (col("n_shingles") > 0) & col("doc_id").isNotNull()
    )
    duplicates = with_group_aggregates(
        valid_sketches.select("digest", "node", "doc_id"),
        ["digest"],
        F.min("node").alias("other"),
        min_by("doc_id", "node").alias("other_id"),
        F.count("*").alias("size"),
        salt_by="node",
        having="size > 1",
    ).filter(col("node") != col("other"))

    members = materialize_as_table(
        _bucket_members(valid_sketches.join(duplicates, "node", "anti"))
    )
    doc_keys = valid_sketches.join(members, "node", "semi").select(
        "node", "doc_id", "text_hash"
    )
    candidates = materialize_as_table(
        texts.join(
            broadcast_if_small(materialize_as_table(doc_keys)), ["doc_id", "text_hash"]
        )
        .select("node", "doc_id", "text")
        .distinct()
    )
    pivot_links = materialize_as_table(
        _verify_pairs(_pivot_pairs(members), candidates, settings)
    )
    unresolved = candidates.join(_unresolved_members(members, pivot_links), "node")
    cross_links = _verify_pairs(
        _pairs_across_groups(unresolved, settings), candidates, settings
    )

    links = [
        df.select("doc_id", "other_id") for df in (duplicates, pivot_links, cross_links)
    ]
    components = connected_components(reduce(DataFrame.union, links))
    component_id = coalesce("component", "doc_id")
    return keyed_join(
        sketches.select("doc_id", "n_shingles"),
        components.toDF("doc_id", "component"),
        "doc_id",
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, settings: MinHash = MinHash()) -> DataFrame:
    """Return the rows that ``near_duplicates`` keeps, deduplicated by id and text."""
    duplicate_ids = materialize_as_table(
        near_duplicates(docs, settings)
        .groupBy("doc_id", "kept")
        .count()
        .filter(~col("kept") | (col("count") > 1))
        .drop("count")
    )
    rows = pack_row_struct(docs, "doc_id")
    unique_rows = keyed_join(rows, broadcast_if_small(duplicate_ids), "doc_id", "anti")
    deduplicated_rows = (
        keyed_join(
            rows, broadcast_if_small(duplicate_ids.filter("kept")), "doc_id", "semi"
        )
        .withColumn("text_hash", xxhash64("row.text"))
        .dropDuplicates(["doc_id", "text_hash"])
    )
    return unique_rows.select("row.*").union(deduplicated_rows.select("row.*"))


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle fingerprints of each text."""
    words = Words([text.lower() for text in as_bytes(texts)])
    hashes = words.fingerprints()
    shingles, sets = rolling_reduce(hashes, width), []
    for start, count in zip(words.first.tolist(), words.counts.tolist()):
        if count <= width:
            sets.append(rolling_reduce(hashes[start : start + count], count))
        else:
            doc_shingles = np.sort(shingles[start : start + count - width + 1])
            sets.append(
                doc_shingles[
                    np.concatenate([[True], doc_shingles[1:] != doc_shingles[:-1]])
                ]
            )
    return sets


def _compute_sketches(texts: DataFrame, settings: MinHash) -> DataFrame:
    """Compute shingle counts, digests and band keys. ``node`` is a row id once materialized."""
    signer = cache_per_worker(texts.sparkSession, partial(CirculantSigner, settings))

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = _shingle_sets(batch["text"], settings.shingle_words)
            signatures = np.array(
                [signer().signature(shingles) for shingles in sets], np.uint64
            )
            band_rows = signatures.reshape(
                len(sets), settings.rows, settings.bands
            ).swapaxes(0, 1)
            band_keys = reduce(
                chain, band_rows, np.arange(settings.bands, dtype=np.uint64)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                    "bands": list(band_keys.view(np.int64)),
                }
            )

    schema = (
        "doc_id long, text_hash long, n_shingles long, digest binary, bands array<long>"
    )
    return texts.mapInArrow(sketch_batches, schema).withColumn(
        "node", monotonically_increasing_id()
    )


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets; ``company`` sums each member's bucket sizes."""
    entries = sketches.select("node", explode("bands").alias("bucket"))
    size = F.count("*").alias("size")
    members = with_group_aggregates(
        entries, ["bucket"], size, salt_by="node", having="size > 1"
    )
    return members.withColumn("company", F.sum("size").over(Window.partitionBy("node")))


def _pivot_pairs(members: DataFrame) -> DataFrame:
    """Pair each member with its bucket's most representative member (highest ``company``)."""
    pivot = F.max(struct("company", "node")).alias("pivot")
    return (
        with_group_aggregates(members, ["bucket"], pivot, salt_by="node")
        .select("node", col("pivot.node").alias("other"), "pivot.company")
        .filter(col("node") != col("other"))
        .distinct()
    )


def _verify_pairs(pairs: DataFrame, texts: DataFrame, settings: MinHash) -> DataFrame:
    """Filter (``node``, ``other``) pairs by the exact Jaccard similarity of unhashed shingles."""

    def extract_shingles(text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*[words[i:] for i in range(min(settings.shingle_words, len(words)))])
        )

    def is_similar(left_text: bytes, right_text: bytes) -> bool:
        left = extract_shingles(left_text)
        right = extract_shingles(right_text)
        overlap = len(left & right)
        return 100 * overlap >= settings.min_percent * (
            len(left) + len(right) - overlap
        )

    def compare_texts(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        return pa.array(
            map(is_similar, as_bytes(left_texts), as_bytes(right_texts)), pa.bool_()
        )

    # Salt the join to avoid skew: a large group is split across tasks, replicating its pivot text.
    salted = pairs.select("*", compute_salt("node"))
    other_texts = texts.toDF("other", "other_id", "other_text")
    return (
        salted.join(texts, "node")
        .join(replicate_for_salts(other_texts, salted, "other"), ["other", "salt"])
        .filter(make_sliced_udf(compare_texts, pa.bool_())("text", "other_text"))
        .drop("text", "other_text", "salt")
    )


def _unresolved_members(members: DataFrame, pivot_links: DataFrame) -> DataFrame:
    """Return the members of buckets with unchecked pairs. Each ``group`` is already connected."""
    groups = pivot_links.groupBy("node").agg(
        F.max(struct("company", "other")).alias("pivot")
    )
    grouped = (
        members.filter(col("size") > 2)
        .join(groups, "node", "left")
        .select("bucket", "node", coalesce("pivot.other", "node").alias("group"))
    )
    is_mixed = (F.min("group") < F.max("group")).alias("mixed")
    unresolved = with_group_aggregates(
        grouped, ["bucket"], is_mixed, salt_by="node", having="mixed"
    )
    return unresolved.select("node", "group").distinct()


def _pairs_across_groups(texts: DataFrame, settings: MinHash) -> DataFrame:
    """Return a superset of the similar pairs whose members belong to different groups.

    With shingles ordered from rare to common, the overlap of two sets is at most the shorter suffix
    starting at their first shared shingle. This bounds the size of a matching set (``max_other``).
    Whole groups are pruned by their loosest bounds before any of their members are paired.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = _shingle_sets(batch["text"], settings.shingle_words)
            sizes = np.array([len(shingles) for shingles in sets])
            keys = {
                name: np.repeat(batch[name].to_numpy(), sizes)
                for name in ("node", "group")
            }
            hashes = np.concatenate(sets).view(np.int64)
            yield pa.record_batch(
                {**keys, "size": np.repeat(sizes, sizes), "shingle": hashes}
            )

    shingles = texts.mapInArrow(
        explode_shingles, "node long, group long, size long, shingle long"
    )
    n_groups = count_distinct("group").alias("groups")
    frequency_window = Window.partitionBy("node").orderBy(desc("groups"), "shingle")
    percent = settings.min_percent
    size = col("size")
    suffix_length = col("left")
    prefixes = materialize_as_table(
        with_group_aggregates(
            shingles, ["shingle"], n_groups, salt_by="node", having="groups > 1"
        )
        .withColumn("left", row_number().over(frequency_window).cast("long"))
        .filter(100 * suffix_length >= percent * size)
        .withColumn(
            "max_other", floor((100 + percent) * suffix_length / percent) - size
        )
        .select("shingle", "node", "group", "size", "max_other")
    )

    prefix_index = prefixes.filter(col("max_other") >= size).toDF(
        "shingle", "other", "other_group", "other_size", "other_max"
    )
    group_bounds = prefix_index.groupBy("shingle", "other_group").agg(
        F.min("other_size").alias("other_size"), F.max("other_max").alias("other_max")
    )
    size_filter = (col("other_size") <= least(size, "max_other")) & (
        size <= col("other_max")
    )
    return (
        keyed_join(prefixes, group_bounds, "shingle", "inner")
        .filter((col("group") != col("other_group")) & size_filter)
        .drop("other_size", "other_max")
        .join(prefix_index, ["shingle", "other_group"])
        .filter(size_filter)
        .select(
            least("node", "other").alias("node"),
            greatest("node", "other").alias("other"),
        )
        .distinct()
    )
