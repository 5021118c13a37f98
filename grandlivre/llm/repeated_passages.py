"""Deduplicate passages across documents using sharded Aho-Corasick automata.

1. Each sliding window of words has an anchor: the minimum fingerprint of its n-grams
   (Schleimer et al., "Winnowing", 2003). Identical windows have identical anchors, so a text
   segment can only be a duplicate if its anchor occurs in multiple documents.
2. Anchors are hash-partitioned into shards of bounded size. Each candidate segment is routed only
   to the shard that owns its anchor, which avoids sending every document to every shard.
3. Each shard confirms which windows repeat, merges windows that always co-occur into phrases,
   compiles the phrases into an automaton, and finds their exact word-level matches.

The segments of a hot anchor are salted across multiple shards. A Spark aggregation then provides
each of those shards with the first document that contains each window.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_set, lit, pmod, struct, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from grandlivre.llm.columns import unpack_row_struct
from grandlivre.llm.tasks import as_bytes, concat_ranges, slice_batches, make_sliced_udf
from grandlivre.llm.words import Words, rolling_reduce
from grandlivre.operators.joins import keyed_join, with_group_aggregates
from grandlivre.session import shuffle_partitions
from grandlivre.workspace import materialize_as_table

# Salt buckets hash to shards and shards hash to tasks; several of each are needed to balance load.
_PARTS_PER_SHARD = 16
_MIN_SHARDS_PER_TASK = 8
_SEGMENTS_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "anchor": pa.int64(),
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "stretch": pa.binary(),
        "places": pa.list_(pa.int32()),
    }
)
_OCCURRENCES_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "text_hash", "start", "end", "first_doc_id"], pa.int64())
)
_REMOVAL_RESULT_TYPE = pa.struct(
    {"text": pa.string(), "n_words": pa.int64(), "n_removed": pa.int64()}
)


@dataclass(frozen=True)
class PassageConfig:
    """``window_words`` is the minimum passage length. The other fields only affect the plan."""

    window_words: int = 50
    anchor_words: int = 20
    shard_stretches: int = 4000

    def __post_init__(self) -> None:
        if not 1 <= self.anchor_words <= self.window_words:
            raise ValueError("anchor_words must lie between 1 and window_words")


def find_repeated_passages(
    docs: DataFrame, config: PassageConfig = PassageConfig()
) -> DataFrame:
    """Find all occurrences of phrases of at least ``window_words`` shared by multiple documents.

    Returns ``doc_id``, ``text_hash`` (xxhash64, to distinguish rows with the same id), the word
    offsets ``start`` and ``end``, and ``first_doc_id``, the lowest id containing the phrase. A long
    passage is reported as multiple overlapping phrases.
    """
    return _occurrences(
        _prepare_docs_for_join(docs.select("doc_id", "text")), config
    ).distinct()


def remove_repeated_passages(
    docs: DataFrame, config: PassageConfig = PassageConfig()
) -> DataFrame:
    """Remove from ``text`` every window of words that also occurs in a document with a lower id.

    Adds ``n_words`` (the original word count) and ``n_removed``. Windows are matched against the
    original input. Whitespace in the remaining text is preserved, and null text stays null.
    Duplicates within a document, or between rows with the same id, are kept. Rows with a null id
    are excluded from matching and keep their text.

    Texts are never truncated, and empty input produces empty output. Other columns are preserved
    unless an output column has the same name.
    """
    return unpack_row_struct(_remove_passages(docs, config), col("counts"))


def cut_repeated_passages(
    docs: DataFrame, config: PassageConfig = PassageConfig()
) -> DataFrame:
    """Like ``remove_repeated_passages``, but add no columns and drop rows that lose every word."""
    emptied = (col("counts.n_removed") == col("counts.n_words")) & (
        col("counts.n_words") > 0
    )
    return _remove_passages(docs, config).where(~emptied).select("row.*")


def _remove_passages(docs: DataFrame, config: PassageConfig) -> DataFrame:
    prepared_docs = _prepare_docs_for_join(docs)
    spans_by_doc = (
        _occurrences(prepared_docs, config)
        .where(col("first_doc_id") < col("doc_id"))
        .groupBy("doc_id")
        .agg(collect_set(struct("text_hash", "start", "end")).alias("cuts"))
    )
    row_spans = F.filter("cuts", lambda span: span["text_hash"] == col("text_hash"))
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    remove_words_udf = make_sliced_udf(
        _remove_word_ranges, _REMOVAL_RESULT_TYPE
    ).asNondeterministic()
    return (
        keyed_join(prepared_docs, spans_by_doc, "doc_id")
        .withColumn("cut", remove_words_udf("text", row_spans))
        .select(
            col("row").withField("text", col("cut.text")).alias("row"),
            col("cut").dropFields("text").alias("counts"),
        )
    )


def _prepare_docs_for_join(docs: DataFrame) -> DataFrame:
    """Build the projection shared by all joins, so that Spark shuffles the texts only once."""
    text = col("text").cast("string")
    return docs.select(
        col("doc_id").cast("long"),
        text,
        xxhash64(text).alias("text_hash"),
        struct("*").withField("text", lit("")).alias("row"),
    )


def _occurrences(docs: DataFrame, config: PassageConfig) -> DataFrame:
    routes = _route_anchors_to_shards(docs, config)
    segments = _extract_segments(docs, routes, config)
    hot_segments = _extract_segments(docs, routes.where("crowded"), config)

    def search(shard: pa.Table, global_bounds: pa.Table) -> pa.Table:
        return _search_shard(shard, global_bounds, config.window_words)

    return (
        segments.groupBy("shard")
        .cogroup(
            _window_doc_bounds_across_shards(hot_segments, config.window_words).groupBy(
                "shard"
            )
        )
        .applyInArrow(search, from_arrow_schema(_OCCURRENCES_SCHEMA))
    )


def _anchored_runs(words: Words, config: PassageConfig) -> tuple[np.ndarray, ...]:
    """Return the text index, anchor, first and last word of each run of same-anchor windows."""
    window_counts = np.maximum(words.counts - config.window_words + 1, 0)
    starts = concat_ranges(words.first[:-1], window_counts)
    ngram_hashes = rolling_reduce(words.fingerprints(), config.anchor_words)
    # Pack the position into the low 32 bits so the minimum identifies the leftmost smallest hash.
    position_mask = np.uint64(0xFFFFFFFF)
    packed = ngram_hashes & ~position_mask | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    minima = rolling_reduce(
        packed, config.window_words - config.anchor_words + 1, np.minimum
    )
    positions = (minima[starts] & position_mask).astype(np.int64)
    run_starts = np.flatnonzero(np.diff(positions, prepend=-1))
    run_ends = np.flatnonzero(np.diff(positions, append=-1))
    rows = np.searchsorted(words.first, starts[run_starts], "right") - 1
    anchors = ngram_hashes[positions[run_starts]].view(np.int64)
    return rows, anchors, starts[run_starts], starts[run_ends] + config.window_words - 1


def _route_anchors_to_shards(docs: DataFrame, config: PassageConfig) -> DataFrame:
    """Assign a shard to each (document, anchor) pair whose anchor occurs in multiple documents."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            rows, anchors, _, _ = _anchored_runs(Words(as_bytes(batch["text"])), config)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"].take(rows), "anchor": anchors}
            )

    anchors = materialize_as_table(
        docs.where(col("doc_id").isNotNull())
        .select("doc_id", "text")
        .mapInArrow(extract_anchors, "doc_id long, anchor long")
    )
    count = F.count("*").alias("uses")
    recurs = (F.min("doc_id") < F.max("doc_id")).alias("recurs")
    recurring = materialize_as_table(
        with_group_aggregates(
            anchors, ["anchor"], count, recurs, salt_by="doc_id", having="recurs"
        )
    )
    n_shards = max(
        recurring.count() // config.shard_stretches,
        _MIN_SHARDS_PER_TASK * shuffle_partitions(docs.sparkSession),
    )
    n_salts = ceil(col("uses") * _PARTS_PER_SHARD / config.shard_stretches)
    shard = pmod(xxhash64("anchor", pmod(xxhash64("doc_id"), n_salts)), lit(n_shards))
    return recurring.select(
        "doc_id", "anchor", shard.alias("shard"), (n_salts > 1).alias("crowded")
    )


def _extract_segments(
    docs: DataFrame, routes: DataFrame, config: PassageConfig
) -> DataFrame:
    """Extract the routed segments. ``places`` lists each segment's word offsets in its text."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = Words(as_bytes(batch["text"]))
            keys = list(
                zip(batch["doc_id"].to_pylist(), batch["text_hash"].to_pylist())
            )
            shard_maps = [
                dict(
                    zip(
                        *[
                            field.to_numpy().tolist()
                            for field in doc_routes.values.flatten()
                        ]
                    )
                )
                for doc_routes in batch["routes"]
            ]
            rows, anchors, first, last = _anchored_runs(words, config)
            runs = (
                rows,
                anchors,
                words.starts[first],
                words.ends[last],
                first - words.first[rows],
            )
            offsets = defaultdict(set)
            for row, anchor, start, end, offset in zip(
                *[column.tolist() for column in runs]
            ):
                if (shard := shard_maps[row].get(anchor)) is not None:
                    offsets[shard, anchor, *keys[row], words.data[start:end]].add(
                        offset
                    )
            if offsets:
                yield pa.record_batch(
                    [*zip(*offsets), [*map(list, offsets.values())]], _SEGMENTS_SCHEMA
                )

    routes_by_doc = routes.groupBy("doc_id").agg(
        collect_set(struct("anchor", "shard")).alias("routes")
    )
    routed_docs = keyed_join(docs, routes_by_doc, "doc_id", "inner")
    return routed_docs.mapInArrow(extract, from_arrow_schema(_SEGMENTS_SCHEMA))


def _fingerprint_windows(
    words: Words, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, first word index and fingerprint of every window."""
    counts = words.counts - width + 1
    starts = concat_ranges(words.first[:-1], counts)
    hashes = rolling_reduce(words.fingerprints(), width)[starts].view(np.int64)
    return np.repeat(np.arange(len(counts)), counts), starts, hashes


def _window_doc_bounds_across_shards(segments: DataFrame, width: int) -> DataFrame:
    """Return the global minimum and maximum ``doc_id`` for each repeated window in each shard."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "stretch"):
            rows, _, hashes = _fingerprint_windows(
                Words(as_bytes(batch["stretch"])), width
            )
            window_rows = batch.select(["shard", "anchor", "doc_id"]).take(rows)
            yield window_rows.append_column("window", pa.array(hashes))

    join_keys = ["anchor", "window"]
    shard_bounds = (
        segments.mapInArrow(
            extract_windows, "shard long, anchor long, doc_id long, window long"
        )
        .groupBy("shard", *join_keys)
        .agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("greatest"))
    )
    global_bounds = shard_bounds.groupBy(*join_keys).agg(
        F.min("least").alias("first"), F.max("greatest").alias("last")
    )
    return keyed_join(
        shard_bounds, global_bounds.where("first < last"), join_keys, "inner"
    )


def _search_shard(shard: pa.Table, global_bounds: pa.Table, width: int) -> pa.Table:
    """Compile a shard's repeated phrases into an automaton and search its segments for them."""
    encoded = shard["stretch"].combine_chunks().dictionary_encode()
    words = Words(as_bytes(encoded.dictionary))
    segment_by_row = encoded.indices.to_numpy()
    doc_ids = shard["doc_id"].to_numpy()
    phrases = _recurring_phrases(words, segment_by_row, doc_ids, global_bounds, width)
    if not phrases:
        return _OCCURRENCES_SCHEMA.empty_table()

    # Encode each word as two characters from disjoint ranges so matches align to word boundaries.
    high, low = np.divmod(words.to_arrow().dictionary_encode().indices.to_numpy(), 128)
    symbols = (
        np.stack([1 + low, 256 + high], axis=1)
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )
    automaton = ahocorasick.Automaton()
    for start, end, first_doc_id in phrases:
        automaton.add_word(symbols[2 * start : 2 * end], (end - start, first_doc_id))
    automaton.make_automaton()
    bounds = (2 * words.first).tolist()
    matches = [
        list(automaton.iter(symbols[start:end]))
        for start, end in zip(bounds, bounds[1:])
    ]

    keys = zip(
        shard["doc_id"].to_numpy().tolist(), shard["text_hash"].to_numpy().tolist()
    )
    occurrences = [
        (
            *key,
            offset + (last + 1) // 2 - length,
            offset + (last + 1) // 2,
            first_doc_id,
        )
        for key, segment, offsets in zip(
            keys, segment_by_row, shard["places"].to_numpy()
        )
        for offset in offsets.tolist()
        for last, (length, first_doc_id) in matches[segment]
    ]
    return pa.table([*zip(*occurrences)], schema=_OCCURRENCES_SCHEMA)


def _recurring_phrases(
    words: Words,
    segment_by_row: np.ndarray,
    doc_ids: np.ndarray,
    global_bounds: pa.Table,
    width: int,
) -> list[tuple[int, int, int]]:
    """Merge repeated windows that always co-occur into ``(start, end, first_doc_id)`` phrases."""
    segments, starts, hashes = _fingerprint_windows(words, width)
    unique, window_ids = np.unique(hashes, return_inverse=True)
    hot_window_ids = np.searchsorted(unique, global_bounds["window"].to_numpy())

    def reduce_ids(reducer: np.ufunc, initial: int, column: str) -> np.ndarray:
        by_segment = np.full(len(words.counts), initial)
        by_window = np.full(len(unique), initial)
        reducer.at(by_segment, segment_by_row, doc_ids)
        reducer.at(by_window, window_ids, by_segment[segments])
        reducer.at(by_window, hot_window_ids, global_bounds[column].to_numpy())
        return by_window[window_ids]

    limits = np.iinfo(np.int64)
    first = reduce_ids(np.minimum, limits.max, "first")
    last = reduce_ids(np.maximum, limits.min, "last")

    # Two adjacent windows always co-occur if the pair is as frequent as each individual window.
    counts = np.bincount(window_ids)[window_ids]
    adjacent = segments[:-1] == segments[1:]
    pair_keys = np.where(adjacent, window_ids[:-1] * len(unique) + window_ids[1:], -1)
    _, pairs, pair_counts = np.unique(
        pair_keys, return_inverse=True, return_counts=True
    )
    mergeable = (
        adjacent
        & (pair_counts[pairs] == counts[:-1])
        & (pair_counts[pairs] == counts[1:])
    )
    mergeable &= (first[:-1] == first[1:]) & (last[:-1] == last[1:])
    is_start = np.append(True, ~mergeable) & (first < last)
    is_end = np.append(~mergeable, True)
    ends = starts[is_end & (first < last)] + width
    return list(zip(starts[is_start].tolist(), ends.tolist(), first[is_start].tolist()))


def _remove_word_ranges(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    """Remove the given word ranges, along with their trailing whitespace, from each text."""
    words = Words(as_bytes(texts))
    spans = cuts.flatten()
    base_offsets = np.repeat(
        words.first[:-1], cuts.value_lengths().fill_null(0).to_numpy()
    )
    start_counts, end_counts = (
        np.bincount(
            base_offsets + spans.field(field).to_numpy(),
            minlength=len(words.starts) + 1,
        )
        for field in ("start", "end")
    )
    removed = np.cumsum(start_counts - end_counts) > 0
    n_removed = np.diff(np.append(0, np.cumsum(removed))[words.first])

    output = texts.cast(pa.large_binary()).to_pylist()
    for row in np.flatnonzero(n_removed):
        word_slice = slice(words.first[row], words.first[row + 1])
        bounds = np.append(
            words.starts[word_slice] - words.text_starts[row], len(output[row])
        )
        changes = bounds[
            np.flatnonzero(np.diff(removed[word_slice], prepend=False, append=False))
        ]
        edges = [0, *changes.tolist(), len(output[row])]
        output[row] = b"".join(
            output[row][start:end] for start, end in zip(edges[::2], edges[1::2])
        )
    columns = pa.array(output, pa.string()), pa.array(words.counts), pa.array(n_removed)
    return pa.StructArray.from_arrays(columns, fields=list(_REMOVAL_RESULT_TYPE))
