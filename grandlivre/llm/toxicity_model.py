"""The support vector machine (SVM) used for toxicity scoring, fitted to a bounded sample."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from grandlivre.llm.string_kernel import SubsequenceKernel

LOWEST_MARGIN = -2.0
# The score of a word that appears in four toxic texts and no clean texts.
_MIN_TOXICITY_SCORE = 2.0


@dataclass(frozen=True)
class ToxicityModel:
    """SVM parameters. A word's margin is ``bias`` plus its weighted kernel sum over ``landmarks``.

    A text's margin interpolates between its two highest word margins, with weight ``runner_up`` on
    the second. Training leaves that weight at 0 unless isolated matches are common in clean texts.
    """

    kernel: SubsequenceKernel = SubsequenceKernel()
    landmarks: tuple[str, ...] = ()
    coefficients: tuple[float, ...] = ()
    bias: float = LOWEST_MARGIN
    runner_up: float = 0.0


@dataclass(frozen=True)
class TrainingConfig:
    """Limits on the labelled sample, and hyperparameters for SVM size and regularisation."""

    max_toxic_texts: int = 2500
    max_clean_texts: int = 20_000
    max_toxic_sentences: int = 200_000
    max_clean_words: int = 500_000
    landmarks: int = 384
    cost: float = 10.0
    passes: int = 3
    hard_words_per_pass: int = 1200
    kernel: SubsequenceKernel = SubsequenceKernel()
    seed: int = 0


def fit_model(
    vocabulary: np.ndarray,
    bags: list[np.ndarray],
    clean_counts: dict[str, int],
    config: TrainingConfig,
) -> ToxicityModel:
    """Train the model by alternating SVM fitting with hard example mining.

    ``bags`` holds each toxic text as indexes into ``vocabulary``. A bag is represented by its
    highest-scoring words, and bags with no candidate toxic word are dropped as mislabelled. Every
    clean word is a negative example, but only hard negatives near the margin are used for fitting.
    """
    kernel = config.kernel
    rng = np.random.default_rng(config.seed)
    clean_words = np.array(list(clean_counts), object)
    scores = _initial_word_scores(vocabulary, bags, clean_counts)
    is_candidate = scores >= min(_MIN_TOXICITY_SCORE, scores.max())
    bags = [bag[is_candidate[bag]] for bag in bags if is_candidate[bag].any()]
    words_per_pass = config.hard_words_per_pass
    hard_negatives = [
        *clean_words[:words_per_pass],
        *rng.choice(clean_words, words_per_pass),
    ]
    negatives: dict[str, float] = {}
    for _ in range(config.passes):
        toxic_counts = Counter(
            word for bag in bags for word in vocabulary[_top_scoring_words(bag, scores)]
        )
        positives = {
            **_generate_obfuscations(toxic_counts, clean_counts, rng),
            **toxic_counts,
        }
        negatives = {word: clean_counts[word] for word in [*hard_negatives, *negatives]}
        toxic_landmarks = [
            word for word, _ in toxic_counts.most_common(config.landmarks // 2)
        ]
        landmarks = tuple(dict.fromkeys([*toxic_landmarks, *negatives]))[
            : config.landmarks
        ]
        model = _fit_svm(positives, negatives, landmarks, config)

        weights = kernel.fold(model.landmarks, model.coefficients)
        scores[is_candidate] = kernel.weighted_sums(vocabulary[is_candidate], weights)
        margins = kernel.weighted_sums(clean_words, weights)
        hard_negatives = clean_words[
            np.argsort(-margins, kind="stable")[:words_per_pass]
        ]
    return model


def _top_scoring_words(bag: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Return the indexes of a bag's top-scoring word and any words with at least half its score."""
    max_score = scores[bag].max()
    return bag[scores[bag] >= min(max_score, max_score / 2)]


def _initial_word_scores(
    vocabulary: np.ndarray, bags: list[np.ndarray], clean_counts: dict[str, int]
) -> np.ndarray:
    """Score each word by the highest smoothed toxic-to-clean ratio of the word or its 4-grams."""

    def get_ngrams(word: str) -> list[str]:
        return [
            f" {word} "[start : start + 4] for start in range(max(len(word) - 1, 1))
        ]

    def count_ngrams(word_counts: Iterable[tuple[str, int]]) -> Counter:
        counts = Counter()
        for word, count in word_counts:
            for ngram in get_ngrams(word):
                counts[ngram] += count
        return counts

    distinct_bags = {bag.tobytes(): bag for bag in bags}.values()
    doc_freqs = np.bincount(np.concatenate(list(distinct_bags))).tolist()
    toxic_ngrams = count_ngrams(zip(vocabulary, doc_freqs))
    clean_ngrams = count_ngrams(clean_counts.items())
    odds = {
        ngram: count / (clean_ngrams[ngram] + 2)
        for ngram, count in toxic_ngrams.items()
    }
    return np.array(
        [
            max(
                count / (clean_counts.get(word, 0) + 2),
                *map(odds.get, get_ngrams(word)),
            )
            for word, count in zip(vocabulary, doc_freqs)
        ]
    )


def _generate_obfuscations(
    toxic_counts: Counter, clean_counts: dict[str, int], rng: np.random.Generator
) -> dict[str, float]:
    """Generate low-weight positive examples from the most common toxic words.

    Each interior position of a word yields one variant with a random letter inserted there.
    """
    letters = sorted(set("".join(toxic_counts)))
    obfuscations = {
        word[:pos] + rng.choice(letters) + word[pos:]: count / len(word) / 10
        for word, count in toxic_counts.most_common(200)
        for pos in range(1, len(word))
    }
    return {
        word: weight
        for word, weight in obfuscations.items()
        if word not in clean_counts
    }


def _fit_svm(
    positives: dict[str, float],
    negatives: dict[str, float],
    landmarks: tuple[str, ...],
    config: TrainingConfig,
) -> ToxicityModel:
    """Minimise the weighted squared hinge loss over Nyström features by Newton's method."""
    kernel = config.kernel
    eigenvalues, eigenvectors = np.linalg.eigh(kernel.gram(landmarks, landmarks))
    whitening = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
        eigenvalues[eigenvalues > 1e-6]
    )
    whitening_with_bias = np.pad(whitening, [(0, 0), (0, 1)])
    features = kernel.gram([*positives, *negatives], landmarks) @ whitening_with_bias
    features[:, -1] = 1
    features[len(positives) :] *= -1
    costs = config.cost * np.array([*positives.values(), *negatives.values()], float)

    def loss(weights: np.ndarray) -> float:
        return weights @ weights + costs @ np.maximum(1 - features @ weights, 0) ** 2

    weights = np.zeros(features.shape[1])
    while True:
        violates_margin = features @ weights < 1
        support = features[violates_margin]
        weighted_support = support.T * costs[violates_margin]
        target = np.linalg.solve(
            np.eye(len(weights)) + weighted_support @ support,
            weighted_support.sum(axis=1),
        )
        next_weights = min(
            (weights + (target - weights) / 2**k for k in range(10)), key=loss
        )
        if loss(next_weights) > 0.9999 * loss(weights):
            break
        weights = next_weights
    coefficients = tuple((whitening @ weights[:-1]).tolist())
    return ToxicityModel(kernel, landmarks, coefficients, float(weights[-1]))
