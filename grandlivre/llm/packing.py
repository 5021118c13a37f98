"""Pack documents into training sequences that each follow a target mixture of sources.

Each source is a queue of tokens. Deficit round-robin (Shreedhar and Varghese, 1996) visits the
queues in turn and credits each with its share of one sequence. The queue emits the largest multiple
of ``grain`` tokens that its credit allows and carries the remainder over as its deficit. The
resulting token stream is split into sequences, so all but the last are full.

The number of tokens a queue has emitted after any round can be computed from the queue totals
alone. Each task can therefore derive the deficits from earlier sequences and partitions without
waiting for them, and a source that dominates the corpus is distributed across all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    length,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
)

from grandlivre.llm.tasks import (
    as_bytes,
    split_bytes,
    offsets,
    concat_ranges,
    slice_batches,
)
from grandlivre.llm.tokenization import token_ids
from grandlivre.operators.ordering import running_sums
from grandlivre.workspace import materialize_as_table

# Fixed-point scale for credit, so that the schedule uses exact integer arithmetic.
CREDIT_PER_TOKEN = 1 << 16
_PIECES_SCHEMA = (
    "doc_id long, source string, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)


@dataclass(frozen=True)
class MixtureConfig:
    """Sequence length and source mixture settings.

    ``weights`` are the sources' target token shares; all other sources, including null, share one
    queue with ``other_weight``. Without weights, the ``max_sources`` largest sources and the pooled
    remainder are weighted by token count, so the mixture stays constant throughout. An exhausted
    queue's share is redistributed to the others, and zero-weight queues are drained last. A larger
    ``grain`` splits documents less often but follows the targets less closely.
    """

    sequence_tokens: int = 2048
    weights: Mapping[str, float] | None = None
    other_weight: float = 0.0
    grain: int = 1
    max_sources: int = 255

    def __post_init__(self) -> None:
        if not 1 <= self.grain <= self.sequence_tokens:
            raise ValueError("grain must lie between 1 and sequence_tokens")
        if min([self.other_weight, *(self.weights or {}).values()]) < 0:
            raise ValueError("Weights must not be negative")


class DeficitRoundRobin:
    """Closed-form deficit round-robin. Quanta are fixed per phase, which ends when a queue empties."""

    def __init__(
        self, totals: Sequence[int], weights: Sequence[float], mixture: MixtureConfig
    ) -> None:
        self._totals = np.array(totals, np.int64)
        self._grain = mixture.grain
        required = self._credit_for(self._totals)
        credit = np.zeros(len(totals), np.int64)
        first_round, phases = 0, []
        while (is_active := credit < required).any():
            shares = np.where(is_active, weights, 0.0)
            shares = (
                shares / shares.sum() if shares.any() else is_active / is_active.sum()
            )
            quanta = np.ceil(
                shares * mixture.sequence_tokens * CREDIT_PER_TOKEN
            ).astype(np.int64)
            phases.append((first_round, credit, quanta))
            n_rounds = (-((credit - required)[quanta > 0] // quanta[quanta > 0])).min()
            first_round = first_round + n_rounds
            credit = credit + n_rounds * quanta
        phases.append((first_round, credit, np.zeros_like(credit)))
        self._first_rounds, self._credits, self._quanta = map(np.array, zip(*phases))

    def sent_before(self, rounds: np.ndarray) -> np.ndarray:
        """Return the cumulative number of tokens each queue emits before each given round."""
        phase = np.searchsorted(self._first_rounds, rounds, "right") - 1
        elapsed = (rounds - self._first_rounds[phase])[:, None]
        tokens = (
            self._credits[phase] + elapsed * self._quanta[phase]
        ) // CREDIT_PER_TOKEN
        return np.minimum(tokens - tokens % self._grain, self._totals)

    def round_of(self, queues: np.ndarray, token_offsets: np.ndarray) -> np.ndarray:
        """Return the round in which each queue emits the token at the given offset."""
        required = self._credit_for(token_offsets + 1)
        phase = (self._credits[:, queues] < required).sum(axis=0) - 1
        shortfall = required - self._credits[phase, queues]
        return (
            self._first_rounds[phase] + (shortfall - 1) // self._quanta[phase, queues]
        )

    def _credit_for(self, tokens: np.ndarray) -> np.ndarray:
        return (tokens + -tokens % self._grain) * CREDIT_PER_TOKEN


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    mixture: MixtureConfig = MixtureConfig(),
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split it into pieces assigned to sequences.

    Returns ``doc_id``, ``source``, the piece's ``start`` and ``length`` within the document's
    ``doc_tokens``, its ``sequence_id`` and ``offset`` in that sequence, and ``ids`` as little-endian
    32-bit integers. Each queue is ordered by document id, nulls first. Every row is packed,
    including duplicates; a null or empty text produces only ``eos_id``.

    Texts are never truncated. Other columns are ignored; empty input produces empty output.
    """
    text = col("text").cast("string")
    ids, id_type = token_ids(docs.sparkSession, text, tokenizer_path, eos_id)
    tokenized = materialize_as_table(
        docs.select(
            col("doc_id").cast("long"), col("source").cast("string"), ids.alias("ids")
        )
        .withColumn("doc_tokens", (length("ids") / id_type.itemsize).cast("long"))
        .withColumn("row_id", monotonically_increasing_id())
    )
    queue, schedule = _build_schedule(tokenized, mixture)
    queued = running_sums(
        tokenized.select("row_id", "doc_id", "doc_tokens", queue.alias("queue")),
        ["queue"],
        ["doc_id", "doc_tokens", "row_id"],
        queue_end=col("doc_tokens"),
    )

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids"):
            yield _pieces(batch, schedule, mixture.sequence_tokens, id_type)

    queue_offsets = queued.select("row_id", "queue", "queue_end").hint("shuffle_hash")
    return tokenized.join(queue_offsets, "row_id").mapInArrow(
        split_documents, _PIECES_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, sequence_tokens: int, pad_id: int
) -> DataFrame:
    """Return each sequence's padded ``ids``, unpadded ``n_tokens``, piece offsets and doc ids."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(pad_id.to_bytes(4, "little"))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            rpad(concatenated_ids, 4 * sequence_tokens, padding).alias("ids"),
            "n_tokens",
            col("pieces.offset").alias("offsets"),
            col("pieces.doc_id").alias("doc_ids"),
        )
    )


def _build_schedule(
    tokenized: DataFrame, mixture: MixtureConfig
) -> tuple[Column, DeficitRoundRobin]:
    """Return the queue index column (0 is the pooled queue) and the schedule for all queues."""
    token_count = F.sum("doc_tokens").alias("tokens")
    if mixture.weights is None:
        sizes = (
            tokenized.filter(col("source").isNotNull())
            .groupBy("source")
            .agg(token_count)
        )
        top_sources = sizes.orderBy(desc("tokens"), "source").limit(mixture.max_sources)
        sources = sorted(row.source for row in top_sources.collect())
    else:
        sources = sorted(mixture.weights)
    source_position = array_position(lit(sources).cast("array<string>"), col("source"))
    queue = coalesce(source_position, lit(0))

    sizes = dict(tokenized.groupBy(queue).agg(token_count).collect())
    totals = weights = [
        sizes.get(queue_idx, 0) for queue_idx in range(len(sources) + 1)
    ]
    if mixture.weights is not None:
        weights = [
            mixture.other_weight,
            *[mixture.weights[source] for source in sources],
        ]
    return queue, DeficitRoundRobin(totals, weights, mixture)


def _pieces(
    docs: pa.RecordBatch, schedule: DeficitRoundRobin, seq_len: int, id_type: np.dtype
) -> pa.RecordBatch:
    """Split documents at round-robin turn boundaries, then at sequence boundaries."""
    queue, doc_end, doc_tokens = (
        docs[c].to_numpy() for c in ("queue", "queue_end", "doc_tokens")
    )
    doc_start = doc_end - doc_tokens
    first_round = schedule.round_of(queue, doc_start)
    n_turns = schedule.round_of(queue, doc_end - 1) - first_round + 1
    doc_idx = np.repeat(np.arange(len(docs)), n_turns)
    rounds, round_idx = np.unique(
        concat_ranges(first_round, n_turns), return_inverse=True
    )
    before = schedule.sent_before(rounds)
    after = schedule.sent_before(rounds + 1)
    stream_end = before.sum(axis=1, keepdims=True) + np.cumsum(after - before, axis=1)

    # Convert each turn's queue offsets to stream offsets by adding the tokens other queues emitted.
    turn_idx = round_idx, queue[doc_idx]
    shift = stream_end[turn_idx] - after[turn_idx]
    start = np.maximum(before[turn_idx], doc_start[doc_idx]) + shift
    end = np.minimum(after[turn_idx], doc_end[doc_idx]) + shift

    n_pieces = np.where(start < end, (end - 1) // seq_len - start // seq_len + 1, 0)
    seq_id = concat_ranges(start // seq_len, n_pieces)
    doc_idx, shift, start, end = (
        np.repeat(arr, n_pieces) for arr in (doc_idx, shift, start, end)
    )
    start, end = np.maximum(start, seq_id * seq_len), np.minimum(
        end, (seq_id + 1) * seq_len
    )
    ids = np.frombuffer(b"".join(as_bytes(docs["ids"])), id_type).astype("<u4")
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "source": docs["source"].take(doc_idx),
            "start": start - shift - doc_start[doc_idx],
            "length": end - start,
            "doc_tokens": doc_tokens[doc_idx],
            "sequence_id": seq_id,
            "offset": start - seq_id * seq_len,
            "ids": split_bytes(ids, 4 * offsets(end - start)).cast(pa.binary()),
        }
    )
