"""Detect credentials using a single deterministic finite automaton (DFA) for all rules.

The rules are compiled once and sent to tasks as transition tables. A single pass over the bytes
finds the start offsets of all matches, and only those matches are rescanned to find their ends.
The scan requires no shuffle, and its run time is independent of the number of rules.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from grandlivre.llm.byte_automaton import (
    SEPARATOR,
    build_anchored_automaton,
    build_reverse_automaton,
)
from grandlivre.llm.redaction import redact
from grandlivre.llm.tasks import as_bytes, offsets, make_sliced_udf


class SecretRule(NamedTuple):
    """A rule matching the prefix ``lead``, then a ``value`` of at least ``min_value_bytes``."""

    kind: str
    lead: str
    value: str
    min_value_bytes: int = 1


# Assignments to credential-like names, cloud access key ids and long hexadecimal keys.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        r"[A-Za-z0-9+/_.=-]+",
        8,
    ),
    SecretRule("access", "", r"AKIA[A-Z0-9]+", 16),
    SecretRule("hex", "", r"[0-9a-f]{32,}"),
)
# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----",
        r"[A-Za-z0-9+/=\r\n]+(-----END [A-Z ]*PRIVATE KEY-----)?",
        32,
    ),
    SecretRule("repository_token", r"gh[pousr]_|glpat-", r"[A-Za-z0-9_-]+", 20),
    SecretRule("chat_token", r"xox[abprs]-", r"[A-Za-z0-9-]+", 10),
    SecretRule("payment_key", r"[rs]k_live_", r"[A-Za-z0-9]+", 16),
    SecretRule(
        "web_token", "", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 30
    ),
    SecretRule("bearer", r"Bearer\x20+", r"[A-Za-z0-9+/_.=-]+", 24),
    SecretRule("url_password", r"://[A-Za-z0-9_.-]+:", r"[^\x00-\x20/@]+@", 4),
)
RULES = BASE_RULES + FORMAT_RULES
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Add a ``secrets`` column of ``(kind, start, end)`` spans, ordered by start, then by rule.

    Offsets are in code points and ``end`` is exclusive. Each rule's matches are leftmost-longest
    and non-overlapping; a match whose value is too short is discarded without a retry. Matches of
    different rules may overlap. Rows are scanned independently, so duplicates and null ids need no
    special handling. Null or empty text yields an empty array.

    Texts are never truncated, and empty input produces empty output. Other columns are preserved
    unless an output column has the same name.
    """
    scanner = _Scanner(rules)
    scan_udf = make_sliced_udf(
        lambda texts: pa.array(scanner.spans(texts), _SPANS_TYPE), _SPANS_TYPE
    )
    return docs.withColumn("secrets", scan_udf(col("text").cast("string")))


def redact_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Replace each ``find_secrets`` match in ``text`` with ``<KIND>``. Null text stays null."""
    scanner = _Scanner(rules)

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(redact, texts.to_pylist(), scanner.spans(texts)), pa.string()
        )

    return docs.withColumn(
        "text", make_sliced_udf(redact_batch, pa.string())(col("text").cast("string"))
    )


class _Scanner:
    def __init__(self, rules: Sequence[SecretRule]) -> None:
        patterns = [f"(?:{rule.lead})(?:{rule.value})" for rule in rules]
        self._starts = build_reverse_automaton(patterns)
        self._rules = [
            (
                rule,
                build_anchored_automaton(rule.lead),
                build_anchored_automaton(pattern),
            )
            for rule, pattern in zip(rules, patterns)
        ]

    def spans(self, texts: pa.Array) -> list[list[dict]]:
        encoded = as_bytes(texts)
        data = SEPARATOR.join(encoded)
        spans = [[] for _ in encoded]
        text_starts = offsets(np.array([len(text) + 1 for text in encoded]))
        continuations = np.flatnonzero(np.frombuffer(data, np.uint8) >> 6 == 0b10)
        for start, rule_idx, end in sorted(self._matches(data)):
            row = text_starts.searchsorted(start, "right") - 1
            byte_offsets = np.array([text_starts[row], start, end])
            origin, start, end = (
                byte_offsets - continuations.searchsorted(byte_offsets)
            ).tolist()
            kind = self._rules[rule_idx][0].kind
            spans[row].append(
                {"kind": kind, "start": start - origin, "end": end - origin}
            )
        return spans

    def _matches(self, data: bytes) -> Iterator[tuple[int, int, int]]:
        rule_masks = self._starts.accepted_after(data[::-1])[::-1]
        positions = np.flatnonzero(rule_masks != 0)
        for rule_idx, (rule, prefix_dfa, full_dfa) in enumerate(self._rules):
            starts = positions[
                rule_masks[positions].astype(np.int64) >> rule_idx & 1 == 1
            ]
            end = 0
            while (next_idx := starts.searchsorted(end)) < len(starts):
                start = int(starts[next_idx])
                end = full_dfa.longest_match(data, start)
                if end - prefix_dfa.longest_match(data, start) >= rule.min_value_bytes:
                    yield start, rule_idx, end
