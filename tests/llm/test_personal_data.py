"""Test PII detection against reference regexes and held-out spans. All PII here is synthetic."""

import random
import re
from hashlib import sha256

import pytest

from grandlivre.llm.personal_data import (
    HIGH_CONFIDENCE_KINDS,
    find_personal_data,
    redact_personal_data,
    train_personal_data,
)
from grandlivre.llm.reports import personal_data_findings
from tests.llm.corpus import (
    documents,
    generate_words,
    generate_prose,
    with_conflicting_columns,
)


def digits(text):
    return [int(char) for char in text if char.isdigit()]


def passes_luhn(text):
    doubled = [digit * (1 + i % 2) for i, digit in enumerate(digits(text)[::-1])]
    return (
        13 <= len(doubled) <= 19 and sum(sum(divmod(n, 10)) for n in doubled) % 10 == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 9 <= len(digits(text)) <= 15),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def letters(seed):
    """Return a text containing PII and similar-looking product details, and its PII values."""
    rng, (surname, brand, product) = random.Random(seed), generate_words(3, seed)
    name = f"{rng.choice(['Maria', 'John', 'Petra'])} {surname.title()}"
    phone = f"555-{rng.randint(100, 999)}-{rng.randint(1000, 9999)}"
    part_number = (
        f"{rng.randint(100, 999)}.{rng.randint(100, 999)}.{rng.randint(1000, 9999)}"
    )
    text = (
        f"{generate_prose(9, seed)} So we {rng.choice(['met', 'contact'])} {name} and then "
        f"{rng.choice(['call', 'use'])} {phone} or write to a{seed}@example.org about "
        f"the {brand.title()} {product.title()} kit, part {part_number}x."
    )
    return text, {name, phone, f"a{seed}@example.org"}


@pytest.fixture(scope="module")
def model(spark):
    return train_personal_data(
        documents(spark, [(doc_id, letters(doc_id)[0]) for doc_id in range(300)])
    )


def test_detects_pii_in_held_out_texts_without_training_labels(spark, model):
    docs = documents(
        spark, [(doc_id, letters(doc_id)[0]) for doc_id in range(1000, 1100)]
    )
    rows = find_personal_data(docs, model).collect()
    detected = [
        {row.text[span.start : span.end] for span in row.personal_data} for row in rows
    ]
    assert (
        sum(actual == letters(row.doc_id)[1] for actual, row in zip(detected, rows))
        >= 95
    )
    assert model.labelers.accuracies["format"] > 0.9


def test_fixed_format_spans_match_reference_regexes(spark, model):
    rng = random.Random(0)
    fragments = [
        "4111111111111111",
        "1.2",
        ".255",
        ".256",
        "+1 (555) ",
        "0100",
        "a@b",
        ".c",
        *"@_- é𝔘x",
    ]
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        "a@b@c.d",
        "1.2.3.4.5.6.7.8",
        "0001.2.3.4",
        "a@b.c.@d.e",
    ]
    texts += ["".join(rng.choices(fragments, k=120)) for _ in range(150)]
    rows = [*enumerate(texts), (None, texts[-1]), (9, texts[9])]
    docs = with_conflicting_columns(
        documents(spark, rows), "candidates", "personal_data"
    )
    results = find_personal_data(docs, model).collect()
    assert len(results) == len(rows)
    assert {
        span.kind for row in results for span in row.personal_data
    } >= REFERENCE_PATTERNS.keys()
    for row in results:
        high_confidence_spans = [
            span[:3] for span in row.personal_data if span.kind in HIGH_CONFIDENCE_KINDS
        ]
        assert high_confidence_spans == reference_spans(row.text)


def test_redaction_handles_very_long_character_runs(spark, model):
    runs = " ".join(unit * 100_000 for unit in ("a", "7", "@", "Ab")) + " x "
    rows = [(1, runs + "a@example.org 10.0.0.1"), (2, None)]
    docs = with_conflicting_columns(documents(spark, rows))
    redacted = redact_personal_data(docs, model).orderBy("doc_id")
    assert redacted.columns == docs.columns
    assert [row.text for row in redacted.collect()] == [runs + "<EMAIL> <IP>", None]


def test_sample_corpus_digests(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    for row in (
        personal_data_findings(spark, sample_dir).join(docs, "doc_id", "full").collect()
    ):
        expected = ",".join(
            "{}:{}:{}".format(*span) for span in reference_spans(row.text)
        )
        assert (row.spans, row.base_sha256) == (
            expected,
            sha256(expected.encode()).hexdigest(),
        )
        assert [row[f"n_{kind}"] for kind in REFERENCE_PATTERNS] == [
            expected.count(kind) for kind in REFERENCE_PATTERNS
        ]


def test_empty_table(spark):
    empty = documents(spark, [])
    assert find_personal_data(empty, train_personal_data(empty)).collect() == []
