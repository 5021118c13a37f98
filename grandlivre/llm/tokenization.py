"""Encode text as packed binary token ids using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import os
import re
from array import array
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import Column, SparkSession

from grandlivre.llm.tasks import (
    as_bytes,
    concat_binary_groups,
    cache_per_worker,
    make_sliced_udf,
)
from grandlivre.llm.words import WordCache, Words

_PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")
_LATIN_LETTERS = "".join(filter(_PLAIN_WORD.fullmatch, map(chr, range(256))))
_PROBE_TEXT = f" One two,  three\nfour\t(5) it's \u0301a\x0b\x0c\r\n{_LATIN_LETTERS}. "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return a vocabulary file's path. ``folder`` defaults to the ``TOKENIZER_DIR`` env variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def token_ids(
    spark: SparkSession, text: Column, tokenizer_path: str, end_id: int
) -> tuple[Column, np.dtype]:
    """Return a binary column of each text's token ids followed by ``end_id``, and the ids' dtype.

    The tokenizer file is read on the driver and broadcast. No other special tokens are added.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    max_id = max(
        end_id, *tokenizers.Tokenizer.from_str(tokenizer_json).get_vocab().values()
    )
    id_type = np.dtype("<u2" if max_id < 1 << 16 else "<u4")
    get_encoder = cache_per_worker(
        spark, partial(_Encoder, tokenizer_json, id_type, end_id)
    )
    return (
        make_sliced_udf(lambda texts: get_encoder().encode(texts), pa.binary())(text),
        id_type,
    )


class _Encoder:
    """Encodes text, caching ids per word if the tokenizer ignores whitespace between words.

    Normalisation and pre-tokenization cost more than subword splitting. If they apply to each Latin
    letter independently, Latin words go through a translation table and directly to the tokenizer's
    model. Both properties are checked against a probe text.
    """

    def __init__(self, tokenizer_json: str, id_type: np.dtype, end_id: int) -> None:
        tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._split = tokenizer.model.tokenize
        self._id_code = id_type.char
        self._end = np.array([end_id], id_type).tobytes()
        self._endings = {suffix: self._whole(suffix) for suffix in ("", ".", ",")}
        self._prepared = {
            ord(letter): _prepared(tokenizer, letter) for letter in _LATIN_LETTERS
        }

        added_tokens = tokenizer.get_added_tokens_decoder().values()
        probe = " ".join([_PROBE_TEXT, *[token.content for token in added_tokens]])
        per_word_ids = b"".join(map(self._whole, probe.split()))
        self._words_suffice = per_word_ids == self._whole(probe)
        use_fast_path = per_word_ids == b"".join(map(self._by_letters, probe.split()))
        encode_word = self._by_letters if use_fast_path else self._whole
        self._cache = WordCache(
            lambda words: [encode_word(word.decode()) for word in words],
            pa.large_binary(),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        if self._words_suffice:
            words = Words(as_bytes(texts))
            ids = as_bytes(
                concat_binary_groups(self._cache.values(words.to_arrow()), words.first)
            )
        else:
            ids = [self._whole(text.decode()) for text in as_bytes(texts)]
        return pa.array([packed_ids + self._end for packed_ids in ids], pa.binary())

    def _whole(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return array(self._id_code, ids).tobytes()

    def _by_letters(self, word: str) -> bytes:
        if not (match := _PLAIN_WORD.fullmatch(word)):
            return self._whole(word)
        ids = [token.id for token in self._split(match[1].translate(self._prepared))]
        return array(self._id_code, ids).tobytes() + self._endings[match[2]]


def _prepared(tokenizer: tokenizers.Tokenizer, letter: str) -> str:
    if tokenizer.normalizer is not None:
        letter = tokenizer.normalizer.normalize_str(letter)
    if tokenizer.pre_tokenizer is None:
        return letter
    return "".join(part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(letter))
