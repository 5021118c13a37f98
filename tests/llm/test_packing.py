"""Test sequence packing against the tokenizer and an iterative deficit round-robin simulation."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from grandlivre.llm.packing import (
    CREDIT_PER_TOKEN,
    MixtureConfig,
    DeficitRoundRobin,
    assemble_sequences,
    pack_documents,
)
from grandlivre.llm.reports import PACKING_TOKENIZER, packed_pieces
from grandlivre.llm.tokenization import resolve_tokenizer_path
from tests.llm.corpus import documents, generate_prose, with_conflicting_columns


def simulate_round_robin(totals, weights, mixture):
    """Return the cumulative number of tokens sent by each queue before each round."""
    totals = np.array(totals)
    deficits = np.zeros_like(totals)
    history = [np.zeros_like(totals)]
    while (remaining := totals - history[-1]).any():
        shares = np.where(remaining > 0, weights, 0.0)
        shares = shares if shares.any() else (remaining > 0) * 1.0
        quanta = shares / shares.sum() * mixture.sequence_tokens * CREDIT_PER_TOKEN
        deficits += np.ceil(quanta).astype(int)
        sent = np.minimum(
            deficits // (mixture.grain * CREDIT_PER_TOKEN) * mixture.grain, remaining
        )
        deficits -= sent * CREDIT_PER_TOKEN
        history.append(history[-1] + sent)
    return np.array(history)


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 200), st.integers(0, 9)), min_size=1),
    st.integers(1, 8),
)
def test_closed_form_schedule_matches_simulation(queues, grain):
    (totals, weights), mixture = zip(*queues), MixtureConfig(16, grain=grain)
    schedule = DeficitRoundRobin(totals, weights, mixture)
    history = simulate_round_robin(totals, weights, mixture)
    assert (schedule.sent_before(np.arange(len(history))) == history).all()
    for queue, total in enumerate(totals):
        rounds = schedule.round_of(np.full(total, queue), np.arange(total))
        assert (
            rounds == np.searchsorted(history[:, queue], np.arange(total), "right") - 1
        ).all()


def assert_contiguous(pieces, sequence_length):
    position = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(position, sequence_length)
        assert 0 < piece.length <= sequence_length - piece.offset
        position += piece.length


def make_reference_encoder(name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_each_token_is_packed_exactly_once(spark, name):
    texts = [
        None,
        "",
        " \n",
        "It's ΟΔΟΣ e\u0301 \u0301x\xa0y\x1c 東京 <|endoftext|>!",
        "q" * 3000,
    ]
    texts += ["J\u030c Éßÿ, ÉSSŸ. a.. <|ENDOFTEXT|>", generate_prose(9000, "long")]
    texts += [generate_prose(size, size) for size in range(1, 200, 9)]
    sources = ["a", "a", "b", None, "c"]
    rows = [
        (doc_id, text, "en", sources[doc_id % 5]) for doc_id, text in enumerate(texts)
    ]
    rows += [rows[7], (None, "no id", None, "a")]
    docs = with_conflicting_columns(documents(spark, rows), "ids", "queue", "start")
    pieces = pack_documents(
        docs, resolve_tokenizer_path(name), 1, MixtureConfig(64, max_sources=2)
    ).collect()

    assert_contiguous(pieces, 64)
    encode = make_reference_encoder(name)
    assert Counter(
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    ) == Counter(
        (doc_id, len(ids), position, token)
        for doc_id, ids in [(row[0], encode(row[1])) for row in rows]
        for position, token in enumerate(ids)
    )


def test_sequences_match_mixture_weights_until_source_is_exhausted(
    spark, as_on_a_cluster
):
    rows = [
        (doc_id, "a " * 99, "en", ["web", "web", "code", "rest"][doc_id % 4])
        for doc_id in range(40)
    ]
    mixture = MixtureConfig(128, {"web": 0.3, "code": 0.7})
    docs = documents(spark, rows, partitions=5)
    pieces = pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER), 1, mixture)
    token_counts = defaultdict(Counter)
    for piece in pieces.collect():
        token_counts[piece.sequence_id][piece.source] += piece.length
    assert all(
        abs(token_counts[sequence]["code"] - 0.7 * 128) < 2 for sequence in range(11)
    )
    assert (
        abs(
            sum(token_counts[sequence]["code"] for sequence in range(11))
            - 0.7 * 128 * 11
        )
        < 2
    )
    assert (token_counts[12], token_counts[24]) == ({"web": 128}, {"rest": 128})

    sequences = (
        assemble_sequences(pieces, 128, pad_id=7).orderBy("sequence_id").collect()
    )
    assert [row.n_tokens for row in sequences] == [128] * 31 + [32]
    assert np.frombuffer(sequences[-1].ids, "<u4")[31:].tolist() == [1] + [7] * 96


def test_sample_corpus_checksums(spark, sample_dir):
    encode = make_reference_encoder(PACKING_TOKENIZER)
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    ids = {row.doc_id: np.array(encode(row.text), "<u4") for row in docs}
    pieces = packed_pieces(spark, sample_dir).collect()
    assert_contiguous(pieces, 2048)
    assert sum(piece.length for piece in pieces) == sum(map(len, ids.values()))
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )


def test_empty_table(spark):
    assert (
        pack_documents(
            documents(spark, []), resolve_tokenizer_path(PACKING_TOKENIZER), 1
        ).count()
        == 0
    )
