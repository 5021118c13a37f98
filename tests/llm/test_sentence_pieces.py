"""Test max-plus scan encoding and round-trip decoding against the SentencePiece library."""

import random
import struct
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from grandlivre.llm.reports import PIECE_MODEL, sentencepiece_ids
from grandlivre.llm.sentence_pieces import best_states, decode_pieces, encode_pieces
from grandlivre.llm.tokenization import resolve_tokenizer_path
from tests.helpers import make_df, values
from tests.llm.corpus import documents, generate_prose, with_conflicting_columns


def assert_equals_library(docs, model_path, chunk_chars):
    processor = SentencePieceProcessor(model_file=model_path)
    encoded = encode_pieces(docs, model_path, chunk_chars)
    rows = encoded.collect()
    assert Counter(row.text for row in rows) == Counter(values(docs, "text"))
    assert [row.ids for row in rows] == [
        processor.encode(row.text or "") for row in rows
    ]
    assert all(row.round_trip == ("▁" not in (row.text or "")) for row in rows)
    return encoded


@pytest.mark.parametrize("chunk_chars", [17, 1000])
def test_bpe_matches_sentencepiece_across_chunk_boundaries(spark, chunk_chars):
    rng = random.Random(0)
    fragments = [*"aeinst .=\n\té東𝔘▁", "  ", "the", " international", "====", "<s>"]
    texts = [
        None,
        "",
        " ",
        " " * 333,
        "a" * 301,
        "=" * 150,
        "𝔘" * 60,
        generate_prose(9000, "long"),
    ]
    texts += [generate_prose(400, "unbroken").replace(" ", "")]
    texts += ["".join(rng.choices(fragments, k=size)) for size in range(1, 160, 2)]
    rows = [*enumerate(texts), (7, texts[7]), (None, texts[-1])]
    docs = with_conflicting_columns(documents(spark, rows), "row_id", "chunk", "ids")
    encoded = assert_equals_library(
        docs, resolve_tokenizer_path(PIECE_MODEL), chunk_chars
    )
    assert encoded.columns == [*docs.columns, "round_trip"]


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Serialize a model protobuf with an <unk> piece, the given pieces and default settings."""

    def serialize_piece(text: str, score: float, piece_type: int) -> bytes:
        text_bytes = text.encode()
        score_bytes = struct.pack("<f", score)
        body = b"\n%c%b\x15%b\x18%c" % (
            len(text_bytes),
            text_bytes,
            score_bytes,
            piece_type,
        )
        return b"\n%c%b" % (len(body), body)

    return serialize_piece("<unk>", 0, 2) + b"".join(
        serialize_piece(text, score, 1) for text, score in scores.items()
    )


def test_unigram_path_scores_match_sentencepiece(spark, tmp_path):
    rng = random.Random(0)
    pieces = [
        "▁",
        "a",
        "b",
        "c",
        "ab",
        "bc",
        "ca",
        "abc",
        "bca",
        "cab",
        "▁a",
        "▁bc",
        "abcab",
    ]
    model_path = tmp_path / "unigram.model"
    model_path.write_bytes(
        build_unigram_model({piece: -rng.uniform(1, 4) for piece in pieces})
    )
    texts = ["abc" * 90 + suffix for suffix in ("", "a", "ab")]
    texts += ["".join(rng.choices("aabbcc x", k=size)) for size in range(0, 200, 7)]
    processor = SentencePieceProcessor(model_file=str(model_path))
    for row in encode_pieces(
        documents(spark, enumerate(texts)), str(model_path), 8
    ).collect():
        expected_ids = processor.encode(row.text)
        assert processor.decode(row.ids) == processor.decode(expected_ids)
        actual_score, expected_score = (
            sum(map(processor.get_score, ids)) for ids in (row.ids, expected_ids)
        )
        assert actual_score == pytest.approx(expected_score)


@pytest.mark.parametrize("chunks", range(1, 8))
def test_tree_reduction_finds_highest_scoring_path(chunks):
    sizes = [1, *[3] * (chunks - 1), 1]
    rng = np.random.default_rng(chunks)
    matrices = [rng.normal(size=shape) for shape in zip(sizes, sizes[1:])]

    def score_path(states):
        return sum(
            matrix[transition]
            for matrix, transition in zip(matrices, zip(states, states[1:]))
        )

    assert tuple(best_states(matrices)) == max(
        product(*map(range, sizes)), key=score_path
    )


def test_decoding_matches_sentencepiece(spark):
    model_path = resolve_tokenizer_path(PIECE_MODEL)
    processor = SentencePieceProcessor(model_file=model_path)
    id_lists = [
        [],
        [1],
        [0, 264],
        [1, 264, 2, 264],
        [35, 264],
        [229],
        processor.encode(" é\n𝔘  x "),
        [],
    ]
    df = make_df(spark, [(ids,) for ids in [*id_lists, None]], "ids array<int>")
    decoded = df.select(decode_pieces(col("ids"), model_path).alias("text"))
    assert values(decoded, "text") == [
        *[processor.decode(ids) or "" for ids in id_lists],
        None,
    ]


def test_sample_corpus_round_trips(spark, sample_dir):
    processor = SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    rows = sentencepiece_ids(spark, sample_dir).collect()
    assert {row.doc_id: row.ids for row in rows} == {
        d.doc_id: processor.encode(d.text) for d in docs
    }
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in rows)


def test_empty_table(spark):
    assert (
        encode_pieces(documents(spark, []), resolve_tokenizer_path(PIECE_MODEL)).count()
        == 0
    )
