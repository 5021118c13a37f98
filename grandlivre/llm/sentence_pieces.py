"""SentencePiece encoding as a max-plus parallel scan, and decoding.

Long documents are split into chunks at fixed offsets, possibly inside a piece, and the chunks are
distributed across the cluster. Each chunk yields a transfer matrix: the best path weight from each
entry state to each exit state. A balanced tree of max-plus matrix products determines the state at
every chunk boundary, and each chunk then backtraces its own pieces. A single-chunk document has
only one entry state and one exit state, so it is backtraced within its partition, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    flatten,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
)

from grandlivre.llm.columns import unpack_row_struct, pack_row_struct
from grandlivre.llm.piece_lattice import SPACE_MARKER, PieceLattice
from grandlivre.llm.tasks import (
    as_bytes,
    concat_binary_groups,
    offsets,
    cache_per_worker,
    slice_bounds,
    slice_batches,
    make_sliced_udf,
)
from grandlivre.workspace import materialize_as_table

CHUNK_CHARS = 16_384
_IDS_TYPE = pa.list_(pa.int32())
_ENCODED_TYPE = pa.struct({"ids": _IDS_TYPE, "round_trip": pa.bool_()})
_MATRIX_TYPE = pa.list_(pa.list_(pa.float64()))


def encode_pieces(
    docs: DataFrame, model_path: str, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Encode ``text`` with a unigram or BPE model, adding ``ids`` and ``round_trip`` columns.

    ``round_trip`` is true if the ids decode to the original text, which the model's normalisation
    may prevent. ``chunk_chars`` affects only the query plan. Rows are encoded independently, so
    duplicate rows and null document ids need no special handling. Null text is treated as empty and
    produces no ids. Ties between unigram paths are broken arbitrarily. User-defined symbols are
    treated as ordinary pieces.

    Texts are never truncated, and empty input produces empty output. Existing columns are preserved
    unless an output column has the same name.
    """
    model_proto = Path(model_path).read_bytes()
    get_lattice = cache_per_worker(
        docs.sparkSession, partial(PieceLattice, model_proto)
    )
    decoder = _Decoder(model_proto)

    def check_round_trip(texts: pa.Array, ids: pa.Array) -> pa.Array:
        round_trip = pc.equal(decoder.decode(ids), texts.fill_null(""))
        return pa.StructArray.from_arrays(
            [ids.cast(_IDS_TYPE), round_trip], fields=list(_ENCODED_TYPE)
        )

    def encode(texts: pa.Array) -> pa.Array:
        return check_round_trip(
            texts,
            get_lattice().encode([*map(get_lattice().normalize, texts.to_pylist())]),
        )

    packed_df = pack_row_struct(docs)
    text = col("row.text").cast("string")
    is_long = coalesce(length(text) > chunk_chars, lit(False))
    short_encoded_df = packed_df.filter(~is_long).withColumn(
        "encoded", make_sliced_udf(encode, _ENCODED_TYPE)(text)
    )
    long_df = materialize_as_table(
        packed_df.filter(is_long).withColumn("row_id", monotonically_increasing_id())
    )
    long_encoded_df = (
        _encode_in_chunks(
            long_df.select("row_id", text.alias("text")), get_lattice, chunk_chars
        )
        .join(long_df.hint("merge"), "row_id")
        .select("row", make_sliced_udf(check_round_trip, _ENCODED_TYPE)(text, "ids"))
    )
    return unpack_row_struct(short_encoded_df.union(long_encoded_df), col("encoded"))


def decode_pieces(ids: Column, model_path: str) -> Column:
    """Decode each id list to text, preserving nulls. Invalid UTF-8 bytes become U+FFFD."""
    decoder = _Decoder(Path(model_path).read_bytes())

    def decode(id_lists: pa.Array) -> pa.Array:
        bounds = slice_bounds(
            4 * id_lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        )
        return pa.concat_arrays(
            [decoder.decode(id_lists[start:end]) for start, end in bounds]
        )

    return arrow_udf(decode, "string")(ids)


def best_states(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the best path's state at every chunk boundary, including both endpoints.

    Multiplies adjacent transfer matrices in pairs, recurses on the half-length sequence, then
    recovers each pair's middle state from its entry and exit states.
    """
    if len(matrices) == 1:
        return [0, 0]
    pair_scores = [
        left[:, :, None] + right for left, right in zip(matrices[::2], matrices[1::2])
    ]
    outer_states = best_states(
        [
            *[scores.max(axis=1) for scores in pair_scores],
            *matrices[2 * len(pair_scores) :],
        ]
    )
    states = [0] * (len(matrices) + 1)
    for i, (scores, entry_state, exit_state) in enumerate(
        zip(pair_scores, outer_states, outer_states[1:])
    ):
        states[2 * i : 2 * i + 3] = (
            entry_state,
            int(scores[entry_state, :, exit_state].argmax()),
            exit_state,
        )
    return states


class _Decoder:
    """Decodes ids using a lookup table of each piece's bytes, in mid-text and start-of-text form."""

    def __init__(self, model_proto: bytes) -> None:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        piece_ids = range(len(processor))
        self._silent = np.array(
            [processor.is_control(piece_id) for piece_id in piece_ids]
        )

        def piece_to_bytes(piece_id: int, is_first: bool) -> bytes:
            if processor.is_byte(piece_id):
                return bytes.fromhex(processor.id_to_piece(piece_id)[3:-1])
            if is_first or self._silent[piece_id] or processor.is_unknown(piece_id):
                return processor.decode([piece_id]).encode()
            return processor.id_to_piece(piece_id).replace(SPACE_MARKER, " ").encode()

        self._surfaces = pa.array(
            [
                piece_to_bytes(p, is_first)
                for is_first in (False, True)
                for p in piece_ids
            ]
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().to_numpy()
        non_control_idx = np.flatnonzero(~self._silent[ids])
        text_offsets = np.searchsorted(
            non_control_idx, offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        )
        ids = ids[non_control_idx]
        ids[text_offsets[text_offsets < len(ids)]] += len(self._silent)
        utf8_texts = as_bytes(
            concat_binary_groups(self._surfaces.take(ids), text_offsets)
        )
        is_null = id_lists.is_null().to_numpy(zero_copy_only=False)
        return pa.array(
            [text.decode(errors="replace") for text in utf8_texts], pa.string(), is_null
        )


def _encode_in_chunks(
    texts: DataFrame, get_lattice: Callable[[], PieceLattice], chunk_chars: int
) -> DataFrame:
    """Return ``ids`` per ``row_id``, aggregating only the small transfer matrices in the first pass."""

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.RecordBatch.from_pylist(
                [
                    {"row_id": row["row_id"], "chunk": chunk_idx, **chunk}
                    for row in batch.to_pylist()
                    for chunk_idx, chunk in enumerate(
                        _split_into_chunks(row["text"], get_lattice(), chunk_chars)
                    )
                ]
            )

    def make_chunk_udf(
        func: Callable, return_type: pa.DataType
    ) -> Callable[..., Column]:
        def apply_to_rows(*columns: pa.Array) -> pa.Array:
            rows = zip(*[column.to_pylist() for column in columns])
            return pa.array(
                [func(get_lattice(), *row).tolist() for row in rows], return_type
            )

        return partial(
            make_sliced_udf(apply_to_rows, return_type), "text", "start", "end"
        )

    def find_boundary_states(doc_matrices: pa.Array) -> pa.Array:
        return pa.array(
            [
                best_states([*map(np.array, matrices.as_py())])
                for matrices in doc_matrices
            ],
            _IDS_TYPE,
        )

    join_keys = ["row_id", "chunk"]
    chunks_df = texts.mapInArrow(
        chunk_batches, "row_id long, chunk long, text string, start long, end long"
    )
    # Apply the join's implicit null filter up front so that both passes reuse the same shuffle.
    chunks_df = chunks_df.filter(isnotnull("row_id") & isnotnull("chunk")).repartition(
        *join_keys
    )
    matrix = make_chunk_udf(PieceLattice.transfer_matrix, _MATRIX_TYPE)().alias(
        "matrix"
    )
    states = col("states")
    state_pairs = arrays_zip(
        *[F.slice(states, start, size(states) - 1) for start in (1, 2)]
    )
    states_df = (
        _collect_in_chunk_order(chunks_df.select(*join_keys, matrix), "matrix")
        .select(
            "row_id",
            arrow_udf(find_boundary_states, "array<int>")("matrix").alias("states"),
        )
        .select("row_id", posexplode(state_pairs).alias("chunk", "ends"))
    )
    ids = make_chunk_udf(PieceLattice.backtrace, _IDS_TYPE)(
        col("ends")["0"], col("ends")["1"]
    )
    encoded_df = (
        chunks_df.hint("merge")
        .join(states_df, join_keys)
        .select(*join_keys, ids.alias("ids"))
    )
    return _collect_in_chunk_order(encoded_df, "ids").withColumn("ids", flatten("ids"))


def _collect_in_chunk_order(chunks_df: DataFrame, column: str) -> DataFrame:
    sorted_chunks = sort_array(collect_list(struct("chunk", column)))
    return chunks_df.groupBy("row_id").agg(sorted_chunks[column].alias(column))


def _split_into_chunks(
    text: str, lattice: PieceLattice, chunk_chars: int
) -> Iterator[dict]:
    """Yield chunks no shorter than a piece, with overlap for pieces that cross a boundary."""
    text = lattice.normalize(text)
    overlap = lattice.longest
    step = max(chunk_chars, overlap)
    for start, end in pairwise([0, *range(step, len(text) - overlap, step), len(text)]):
        offset = max(0, start - overlap)
        yield {
            "text": text[offset : end + overlap],
            "start": start - offset,
            "end": end - offset,
        }
