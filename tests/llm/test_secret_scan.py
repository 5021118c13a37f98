"""Test the secret-scanning automaton against Python regexes. All credentials here are fake."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from grandlivre.llm import byte_automaton
from grandlivre.llm.byte_automaton import (
    build_anchored_automaton,
    build_reverse_automaton,
)
from grandlivre.llm.reports import secret_findings
from grandlivre.llm.secret_scan import BASE_RULES, find_secrets, redact_secrets
from tests.llm.corpus import documents, with_conflicting_columns

PATTERNS = ["a(b|cd)*a", "[^a]{2,3}c", "(?i:B)+d?", "(ab?){2}", "(a*b)+c"]
FINDER = build_reverse_automaton(PATTERNS)
SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
REFERENCE_PATTERNS = {
    "assign": (
        rf"""(?ai)({SECRET_NAME_PATTERN})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(deadline=None, max_examples=30)
@given(
    st.lists(st.sampled_from([b"a", b"b", b"c", b"d", b"B", b"cd" * 140]), max_size=30)
)
def test_single_pass_finds_all_match_starts(parts):
    data = b"".join(parts)
    match_masks = FINDER.accepted_after(data[::-1])[::-1]
    for pattern_index, pattern in enumerate(map(re.compile, map(str.encode, PATTERNS))):
        starts = [i for i in range(len(data)) if pattern.match(data, i)]
        assert np.flatnonzero(match_masks >> pattern_index & 1).tolist() == starts


def test_state_is_preserved_across_blocks(monkeypatch):
    data = (b"a" + b"cd" * 400 + b"a")[::-1]
    expected = FINDER.accepted_after(data)
    monkeypatch.setattr(byte_automaton, "_BLOCK_BYTES", 300)
    assert (FINDER.accepted_after(data) == expected).all()


def test_automata_are_minimal():
    assert len(build_anchored_automaton("(a|b)*abb").steps) == 5
    assert (
        len(build_anchored_automaton("a|aa|aaa+").steps)
        == len(build_anchored_automaton("a+").steps)
        == 3
    )


@pytest.mark.parametrize("pattern", ["a*", r"(a)\1", "a(?=b)", "^a", "a+?"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        build_reverse_automaton([pattern])


def test_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "SeCret",
        "api_key",
        "to\u212aen",
        "AKIA",
        "Q7" * 3,
        "0f" * 8,
        *"=:\"' é𝔘\n",
    ]
    texts = [None, "", "token=secret: abcdefghij", "token" + " " * 999]
    texts += ["é" * 99_000 + "ab" * 40_000]
    texts += ["".join(rng.choices(fragments, k=300)) for _ in range(150)]
    rows = [*enumerate(texts), (None, texts[-1]), (5, texts[5])]
    docs = with_conflicting_columns(documents(spark, rows), "secrets")
    results = find_secrets(docs, BASE_RULES).collect()
    assert len(results) == len(rows)
    assert {
        span.kind for row in results for span in row.secrets
    } == REFERENCE_PATTERNS.keys()
    assert [[*map(tuple, row.secrets)] for row in results] == [
        reference_spans(row.text) for row in results
    ]


def test_redaction(spark):
    cases = {
        "é token = " + "ab" * 20 + " rest": "é <ASSIGN> rest",
        "use ghp_" + "Xy" * 18 + ".": "use <REPOSITORY_TOKEN>.",
        "db://reader:made-up@host/x": "db<URL_PASSWORD>host/x",
        f"-----BEGIN PRIVATE KEY-----\n{'Z' * 64}\n-----END PRIVATE KEY-----!": "<PRIVATE_KEY>!",
        "a secret: none, see https://example.org:8080/a@b": None,
        None: None,
    }
    docs = documents(spark, enumerate(cases))
    redacted = redact_secrets(docs).orderBy("doc_id")
    assert redacted.columns == docs.columns
    assert [row.text for row in redacted.collect()] == [
        new or old for old, new in cases.items()
    ]


def test_sample_corpus_digests(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    for row in (
        secret_findings(spark, sample_dir).join(docs, "doc_id", "full").collect()
    ):
        spans = reference_spans(row.text)
        expected = ",".join("{}:{}:{}".format(*span) for span in spans)
        assert (row.spans, row.base_sha256) == (
            expected,
            sha256(expected.encode()).hexdigest(),
        )
        assert [row[f"n_{kind}"] for kind in REFERENCE_PATTERNS] == [
            expected.count(kind) for kind in REFERENCE_PATTERNS
        ]


def test_empty_table(spark):
    assert find_secrets(documents(spark, [])).collect() == []
