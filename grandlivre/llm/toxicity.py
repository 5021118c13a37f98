"""Toxicity scoring using an SVM with a subsequence string kernel and Nyström landmarks.

Scores are max-pooled from words to sentences and from sentences to texts, so a toxic word is not
diluted by the length of the surrounding text (Andrews et al., "Support Vector Machines for
Multiple-Instance Learning", 2002). The kernel tolerates inserted and missing letters. Preprocessing
removes symbols inside words and spaces between single letters.

Training uses a bounded sample of labelled sentences. Scoring requires no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    count_if,
    desc,
    exp,
    explode,
    flatten,
    lit,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from grandlivre.llm.tasks import (
    as_bytes,
    concat_binary_groups,
    offsets,
    cache_per_worker,
    make_sliced_udf,
)
from grandlivre.llm.toxicity_model import (
    LOWEST_MARGIN,
    ToxicityModel,
    TrainingConfig,
    fit_model,
)
from grandlivre.llm.words import WordCache, Words
from grandlivre.workspace import materialize_as_table

MAX_WORD_LETTERS = 32
MAX_SENTENCE_WORDS = 64
_NOT_LETTER = re.compile(r"[\W\d_]+")
_SENTENCE_END = re.compile(rb"[.!?](?<=[^\s.]{2}.)\s|\n")
_SENTENCES_TYPE = pa.list_(pa.list_(pa.string()))
_MODEL_SCHEMA = pa.schema(
    {
        "landmarks": pa.list_(pa.string()),
        "coefficients": pa.list_(pa.float64()),
        "bias": pa.float64(),
    }
)
# Scales the margin before the sigmoid, so that a margin of 1 scores 0.95.
_SHARPNESS = 3.0
_RUNNER_UP_WEIGHTS = (0.0, 0.2, 0.4, 0.6, 0.8)


def train_toxicity(
    texts: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the ``texts`` whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    A labelled text may contain one or more sentences. All sentences in a clean text count as clean.
    In a toxic text, the highest-margin sentences count as toxic and the rest stay unlabelled. Null
    labels are ignored and conflicting labels resolve to toxic. If either class has no words, the
    model classifies everything as clean.
    """
    sentences_df = materialize_as_table(_labelled_sentences(texts, labels, config))
    toxic_sentences_df = (
        sentences_df.where("toxic")
        .orderBy(xxhash64("doc_id"), "number", "words")
        .limit(config.max_toxic_sentences)
    )
    clean_words_df = (
        sentences_df.where("NOT toxic")
        .select("toxic", explode("words").alias("word"))
        .groupBy("toxic", "word")
        .count()
        .orderBy(desc("count"), xxhash64("word"))
        .limit(config.max_clean_words)
    )
    model_rows = (
        toxic_sentences_df.unionByName(clean_words_df, allowMissingColumns=True)
        .coalesce(1)
        .mapInArrow(
            lambda batches: _fit_sample(list(batches), config),
            from_arrow_schema(_MODEL_SCHEMA),
        )
        .collect()
    )
    if not model_rows:
        return ToxicityModel(config.kernel)
    landmarks, coefficients, bias = model_rows[0]
    model = ToxicityModel(config.kernel, tuple(landmarks), tuple(coefficients), bias)
    return replace(model, runner_up=_tune_runner_up_weight(sentences_df, model))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, where 0.5 or higher is classified as toxic.

    Only ``text`` is read, so duplicate rows get the same score and ids may be null. Null texts and
    texts without letters get the minimum score.

    Texts are never truncated, and empty input produces empty output. Existing columns are preserved
    unless an output column has the same name.
    """

    def margins_to_score(margins: Column) -> Column:
        margin = margins[0] + model.runner_up * (margins[1] - margins[0])
        return 1 / (1 + exp(-_SHARPNESS * margin))

    top_margins = _top_two_margins(docs.sparkSession, col("text").cast("string"), model)
    return docs.withColumn("toxicity", top_margins).withColumn(
        "toxicity", margins_to_score(col("toxicity"))
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose toxicity is below ``threshold``, with their columns unchanged."""
    scored_df = score_toxicity(docs.select(struct("*").alias("row"), "text"), model)
    return scored_df.where(col("toxicity") < threshold).select("row.*")


def _fit_sample(
    batches: list[pa.RecordBatch], config: TrainingConfig
) -> Iterator[pa.RecordBatch]:
    """Fit the SVM to sampled toxic sentences and clean words. Yield nothing if either is missing."""
    if not batches:
        return
    sample = pa.Table.from_batches(batches)
    toxic = sample.filter(pc.field("toxic"))
    clean = sample.filter(~pc.field("toxic"))
    if toxic.num_rows and clean.num_rows:
        words = toxic["words"].combine_chunks()
        encoded = words.flatten().dictionary_encode()
        doc_idx = (
            toxic["doc_id"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        doc_offsets = words.offsets.to_numpy()[
            np.flatnonzero(np.diff(doc_idx, prepend=-1))
        ]
        bags = [
            np.unique(bag)
            for bag in np.split(encoded.indices.to_numpy(), doc_offsets[1:])
        ]
        clean_counts = dict(
            zip(clean["word"].to_numpy(), clean["count"].to_numpy().tolist())
        )
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        model = fit_model(vocabulary, bags, clean_counts, config)
        yield pa.RecordBatch.from_pylist([vars(model)], _MODEL_SCHEMA)


def _top_two_margins(spark: SparkSession, text: Column, model: ToxicityModel) -> Column:
    """Return the two highest word margins in each text, counting repeated words separately."""
    get_margin_cache = cache_per_worker(spark, partial(_build_margin_cache, model))

    def compute_top_two(texts: pa.Array) -> pa.Array:
        words, bounds = _merge_single_char_words(as_bytes(texts))
        margins = get_margin_cache().values(words).to_numpy().copy()
        max_margins = _max_margin_per_group(margins, bounds)
        max_idx = np.flatnonzero(margins == np.repeat(max_margins, np.diff(bounds)))
        margins[max_idx[np.searchsorted(max_idx, bounds[:-1][np.diff(bounds) > 0])]] = (
            LOWEST_MARGIN
        )
        return pa.array(
            np.column_stack(
                [max_margins, _max_margin_per_group(margins, bounds)]
            ).tolist()
        )

    return make_sliced_udf(compute_top_two, pa.list_(pa.float64()))(text)


def _tune_runner_up_weight(sentences_df: DataFrame, model: ToxicityModel) -> float:
    """Return the smallest runner-up weight that minimises classification errors on the sampled texts."""
    margins = _top_two_margins(
        sentences_df.sparkSession, array_join("words", " "), model
    )
    sorted_margins = sort_array(flatten(collect_list("margins")), asc=False)
    by_doc = sentences_df.withColumn("margins", margins).groupBy("doc_id", "toxic")
    highest, second = col("worst"), col("second")
    error_counts = (
        by_doc.agg(sorted_margins[0].alias("worst"), sorted_margins[1].alias("second"))
        .agg(
            *[
                count_if((highest + w * (second - highest) >= 0) != col("toxic"))
                for w in _RUNNER_UP_WEIGHTS
            ]
        )
        .first()
    )
    return _RUNNER_UP_WEIGHTS[np.argmin(error_counts)]


def _merge_single_char_words(texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Return the words and per-text word offsets, merging consecutive single-character words."""
    words = Words(texts)
    lead_bytes = np.frombuffer(words.data, np.uint8)[words.starts]
    is_single_char = words.ends - words.starts == 1 + np.digitize(
        lead_bytes, [0xC0, 0xE0, 0xF0]
    )
    is_group_start = np.ones(len(is_single_char) + 1, bool)
    is_group_start[1:-1] = ~(is_single_char[1:] & is_single_char[:-1])
    is_group_start[words.first] = True
    group_offsets = np.flatnonzero(is_group_start)
    return concat_binary_groups(words.to_arrow(), group_offsets), np.searchsorted(
        group_offsets, words.first
    )


def _spelling_variants(word: bytes) -> list[str]:
    """Return lowercase variants of a word: with non-letters removed, and split on non-letters.

    Variants longer than ``MAX_WORD_LETTERS`` are split into overlapping windows.
    """
    lowercased = word.decode().lower()
    if lowercased.isalpha() and len(lowercased) <= MAX_WORD_LETTERS:
        return [lowercased]
    parts = _NOT_LETTER.split(lowercased)
    step = MAX_WORD_LETTERS // 2
    variants = dict.fromkeys(
        ["".join(parts), *[part for part in parts if len(part) > 2]]
    )
    return [
        variant[start : start + MAX_WORD_LETTERS]
        for variant in filter(None, variants)
        for start in range(0, max(len(variant) - step, 1), step)
    ]


def _max_margin_per_group(margins: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    max_margins = np.maximum.reduceat(np.append(margins, LOWEST_MARGIN), bounds[:-1])
    return np.where(
        bounds[:-1] < bounds[1:], np.maximum(max_margins, LOWEST_MARGIN), LOWEST_MARGIN
    )


def _build_margin_cache(model: ToxicityModel) -> WordCache:
    weights = model.kernel.fold(model.landmarks, model.coefficients)

    def compute_margins(words: list[bytes]) -> list[float]:
        variants = [_spelling_variants(word) for word in words]
        sums = model.kernel.weighted_sums(
            [variant for group in variants for variant in group], weights
        )
        bounds = offsets(np.fromiter(map(len, variants), np.int64))
        return _max_margin_per_group(sums + model.bias, bounds).tolist()

    return WordCache(compute_margins, pa.float64())


def _labelled_sentences(
    texts: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample labelled texts and return one row per sentence, with its ``words`` and the text's label."""

    def tokenize_sentences(text: bytes) -> list[list[str]]:
        words, bounds = _merge_single_char_words(_SENTENCE_END.split(text))
        words, bounds = as_bytes(words), bounds.tolist()
        tokenized = [
            [
                variant
                for word in words[start:end]
                for variant in _spelling_variants(word)
            ]
            for start, end in zip(bounds, bounds[1:])
        ]
        size = MAX_SENTENCE_WORDS
        return [
            tokens[start : start + size]
            for tokens in tokenized
            for start in range(0, len(tokens), size)
        ]

    def tokenize_batch(batch: pa.Array) -> pa.Array:
        return pa.array(map(tokenize_sentences, as_bytes(batch)), _SENTENCES_TYPE)

    doc_labels_df = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    shuffled_df = doc_labels_df.orderBy(xxhash64("doc_id", lit(config.seed)))
    sample_df = (
        shuffled_df.where("toxic")
        .limit(config.max_toxic_texts)
        .union(shuffled_df.where("NOT toxic").limit(config.max_clean_texts))
    )
    sentences = make_sliced_udf(tokenize_batch, _SENTENCES_TYPE)(
        col("text").cast("string")
    )
    return (
        texts.select("doc_id", "text")
        .join(broadcast(sample_df), "doc_id")
        .select("doc_id", "toxic", posexplode(sentences).alias("number", "words"))
    )
