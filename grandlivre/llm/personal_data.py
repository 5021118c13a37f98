"""Personal data (PII) detection with weak supervision (Ratner et al., "Data Programming", 2016).

Format, gazetteer and context labelers vote on candidate spans. The label model estimates their
accuracies from the whole corpus, and its soft labels train a logistic classifier. The classifier
also uses each span's shape and neighbouring words, so it can score spans on which labelers abstain.
No labelled data is needed, and the texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    exists,
    exp,
    explode,
    from_json,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    transform,
    xxhash64,
)

from grandlivre.llm.columns import let, unpack_row_struct, pack_row_struct
from grandlivre.llm.label_model import LabelModel, fit_label_model, vote
from grandlivre.llm.personal_spans import candidate_spans
from grandlivre.llm.redaction import redact_column
from grandlivre.operators.evaluation import computed_once
from grandlivre.workspace import materialize_as_table

# Spans of these kinds that pass format validation are reported regardless of classifier score.
HIGH_CONFIDENCE_KINDS = ("email", "ip", "card", "phone")
MAX_TRAINING_SPANS = 100_000
_FEATURE_BUCKETS = 1 << 14
_STEPS, _STEP_SIZE, _RIDGE = 200, 0.5, 0.2


@dataclass(frozen=True)
class Gazetteer:
    """Lowercase word lists used by the labelers. Override them to support other languages."""

    given_names: tuple[str, ...] = tuple(
        """ahmed alice ana andrea anna anne antonio barbara carlos carmen charles claire daniel
        david elena elizabeth emily emma fatima francisco george hans helen isabel james jane
        javier jean jennifer jessica john jose josé juan julia karen klaus laura linda luis manuel
        maria maría marie mary michael michel mohammed nicolas olivia patricia paul peter petra
        pierre richard robert sarah sophie stefan susan thomas ursula wei william""".split()
    )
    street_words: tuple[str, ...] = tuple(
        "ave avenue boulevard court drive lane place rd road square st street way".split()
    )
    # Issuer identification number (IIN) prefixes of the major card networks.
    card_prefixes: tuple[str, ...] = tuple(
        "22 27 34 35 37 4 51 52 53 54 55 6011 62 65".split()
    )
    public_addresses: tuple[str, ...] = (
        "0.0.0.0",
        "127.0.0.1",
        "255.255.255.0",
        "8.8.8.8",
    )
    personal_cues: tuple[str, ...] = tuple(
        """account address call card cell contact dear dr e-mail email fax frau herr iban ip
        lives madame mobile monsieur mr mrs ms name named phone señor señora signed ssn
        tel""".split()
    )
    impersonal_cues: tuple[str, ...] = tuple(
        "build chapter invoice isbn item model order part release serial sku version".split()
    )


@dataclass(frozen=True)
class PersonalDataModel:
    """A fitted label model and the span classifier trained on its soft labels."""

    gazetteer: Gazetteer
    labelers: LabelModel
    weights: tuple[float, ...]

    def probability(self, span: Column) -> Column:
        """Return the probability that a candidate span is personal data."""
        weights = from_json(lit(str(list(self.weights))), "array<double>")
        features = _extract_features(span, self.gazetteer)
        return 1 / (
            1 + exp(-aggregate(features, lit(0.0), lambda acc, i: acc + weights[i]))
        )


def labeler_votes(span: Column, gazetteer: Gazetteer) -> dict[str, Column]:
    """Return each labeler's vote on a candidate span, where ``YES`` means personal data."""
    kind, value = span["kind"], lower(span["value"])
    is_name = kind == "name"
    is_street = kind == "street"
    is_card = kind == "card"
    has_given_name = substring_index(value, " ", 1).isin(*gazetteer.given_names)
    has_street_word = substring_index(value, " ", -1).isin(*gazetteer.street_words)
    has_valid_issuer = (
        value.rlike(f"^(?:{_build_alternation_regex(gazetteer.card_prefixes)})")
        & span["valid"]
    )

    def follows_cue(cues: Iterable[str]) -> Column:
        return lower(span["before"]).rlike(
            rf"(?U)\b(?:{_build_alternation_regex(cues)})\b\W*(?:\w+\W+){{0,2}}\z"
        )

    lacks_word_boundary = span["before"].rlike(r"(?U)[\w+]\z") | span["after"].rlike(
        r"(?U)^\w"
    )
    is_sentence_start = span["before"].rlike(r"(?:^|\n|\S{4}[.!?] )\z")
    return {
        "format": vote(span["valid"], ~span["valid"]),
        "boundaries": vote(span["valid"], lacks_word_boundary),
        "given_names": vote(is_name & has_given_name, is_name & ~has_given_name),
        "street_words": vote(is_street & has_street_word, is_street & ~has_street_word),
        "known_values": vote(
            is_card & has_valid_issuer
            | is_name & has_given_name
            | is_street & has_street_word,
            value.isin(*gazetteer.public_addresses) | is_name & has_street_word,
        ),
        "personal_context": vote(yes=follows_cue(gazetteer.personal_cues)),
        "impersonal_context": vote(no=follows_cue(gazetteer.impersonal_cues)),
        "sentence_start": vote(no=is_name & is_sentence_start & ~has_given_name),
    }


def train_personal_data(
    docs: DataFrame,
    gazetteer: Gazetteer = Gazetteer(),
    max_spans: int = MAX_TRAINING_SPANS,
) -> PersonalDataModel:
    """Fit the label model on all candidate spans, and the classifier on up to ``max_spans``."""
    span = col("span")
    votes = labeler_votes(span, gazetteer)
    span_votes = materialize_as_table(
        docs.select(
            explode(candidate_spans(col("text").cast("string"))).alias("span")
        ).select(
            _extract_features(span, gazetteer).alias("features"),
            xxhash64(span).alias("draw"),
            *[vote_col.alias(labeler) for labeler, vote_col in votes.items()],
        )
    )
    vote_cols = {labeler: col(labeler) for labeler in votes}
    label_model = fit_label_model(span_votes, vote_cols, specialists=True)
    sample = (
        span_votes.sample(
            min(1.0, 1.1 * max_spans / max(span_votes.count(), 1)), seed=0
        )
        .orderBy("draw")
        .limit(max_spans)
        .select("features", label_model.probability(vote_cols).alias("target"))
        .toArrow()
    )
    features = sample["features"].combine_chunks().flatten().to_numpy()
    weights = _fit_logistic(features, sample["target"].to_numpy())
    return PersonalDataModel(gazetteer, label_model, tuple(weights.round(4).tolist()))


def find_personal_data(docs: DataFrame, model: PersonalDataModel) -> DataFrame:
    """Add ``personal_data``: the ``kind``, ``start``, ``end`` and ``probability`` of each span.

    Offsets are in code points and ends are exclusive. Valid spans of ``HIGH_CONFIDENCE_KINDS`` come
    first, in that order and then by start. Spans of other kinds follow if the classifier accepts
    them and no high-confidence span contains them. Rows are processed independently, so duplicates
    and null ids need no special handling; a null or empty text produces an empty list.

    Texts are never truncated, and empty input produces empty output. Other columns are preserved;
    an existing ``personal_data`` column is overwritten.
    """

    def score_span(span: Column) -> Column:
        span_fields = [span[field].alias(field) for field in ("kind", "start", "end")]
        return struct(*span_fields, model.probability(span).alias("probability"))

    def select_spans(spans: Column) -> Column:
        def append_predicted(high_confidence_spans: Column) -> Column:
            def should_append(span: Column) -> Column:
                def contains_span(other: Column) -> Column:
                    return (other["start"] <= span["start"]) & (
                        span["end"] <= other["end"]
                    )

                is_predicted = ~span["kind"].isin(*HIGH_CONFIDENCE_KINDS) & (
                    span["probability"] >= 0.5
                )
                return is_predicted & ~exists(high_confidence_spans, contains_span)

            return concat(high_confidence_spans, F.filter(spans, should_append))

        return let(
            F.filter(spans, lambda span: span["kind"].isin(*HIGH_CONFIDENCE_KINDS)),
            append_predicted,
        )

    rows = pack_row_struct(
        docs, candidate_spans(col("text").cast("string")).alias("candidates")
    )
    eligible_spans = F.filter(
        "candidates", lambda span: ~span["valid"].eqNullSafe(False)
    )
    spans = let(transform(eligible_spans, score_span), select_spans)
    return unpack_row_struct(rows, struct(spans.alias("personal_data")))


def redact_personal_data(docs: DataFrame, model: PersonalDataModel) -> DataFrame:
    """Replace each span that ``find_personal_data`` detects in ``text`` with ``<KIND>``."""
    annotated = find_personal_data(pack_row_struct(docs, "text"), model)
    # Evaluate the spans first: Spark cannot pass an expression containing lambdas to a Python UDF.
    with_spans = computed_once(annotated, "spans", col("personal_data"))
    text = redact_column(col("text"), col("spans"))
    return with_spans.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _build_alternation_regex(words: Iterable[str]) -> str:
    return "|".join([r"(?!)", *[rf"\Q{word}\E" for word in words]])


def _extract_features(span: Column, gazetteer: Gazetteer) -> Column:
    """Return a span's hashed features: votes, kind, shape, first word and neighbouring words."""
    shape = span["value"]
    for pattern, replacement in ((r"\p{Lu}+", "A"), (r"\p{Ll}+", "a"), ("[0-9]", "9")):
        shape = regexp_replace(shape, pattern, replacement)
    features = {
        **labeler_votes(span, gazetteer),
        "kind": span["kind"],
        "shape": shape,
        "opening": regexp_extract(span["value"], r"^(\p{L}+|.{0,2})", 1),
        "word_before": lower(regexp_extract(span["before"], r"(\S*+)\s*+\z", 1)),
        "word_after": lower(regexp_extract(span["after"], r"^\s*(\S*)", 1)),
    }
    hashes = [F.hash(lit(name), feature) for name, feature in features.items()]
    return array(*[pmod(value, lit(_FEATURE_BUCKETS)) for value in hashes])


def _fit_logistic(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Minimise L2-regularised cross-entropy against soft targets using AdaGrad."""
    weights = np.zeros(_FEATURE_BUCKETS)
    grad_sq_sum = np.ones(_FEATURE_BUCKETS)
    if not len(targets):
        return weights
    indices = features.astype(np.intp).reshape(len(targets), -1)
    for _ in range(_STEPS):
        errors = 1 / (1 + np.exp(-weights[indices].sum(axis=1))) - targets
        gradient = np.bincount(
            indices.ravel(), np.repeat(errors, indices.shape[1]), _FEATURE_BUCKETS
        )
        gradient += _RIDGE * weights
        grad_sq_sum += gradient**2
        weights -= _STEP_SIZE * gradient / np.sqrt(grad_sq_sum)
    return weights
