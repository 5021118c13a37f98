"""Redact text spans by replacing them with placeholders."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column

from grandlivre.llm.tasks import make_sliced_udf


def redact(text: str | None, spans: list[dict]) -> str | None:
    """Replace each span with ``<KIND>``. Overlapping spans merge and use the first span's kind."""
    if not spans:
        return text
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"<{span['kind'].upper()}>"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])


def redact_column(text: Column, spans: Column) -> Column:
    """Apply ``redact`` to a text column, given an array of ``(kind, start, end)`` structs."""

    def redact_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(redact, texts.to_pylist(), span_lists.to_pylist()), pa.string()
        )

    return make_sliced_udf(redact_batch, pa.string())(text, spans)
