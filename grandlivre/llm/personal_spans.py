"""Extract candidate PII spans from text for the labeling functions to vote on.

Every pattern runs in time linear in the text length, even on long runs of letters or digits.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column

from grandlivre.llm.tasks import make_sliced_udf

CONTEXT_CHARS = 32
_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DIGIT = re.compile(r"[0-9]")
_CANDIDATES_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "valid": pa.bool_(),
            "value": pa.string(),
            "before": pa.string(),
            "after": pa.string(),
        }
    )
)


def _is_ip_address(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = [*map(int, _DIGIT.findall(value))][::-1]
    luhn_sum = sum(digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(value: str) -> bool:
    return 9 <= len(_DIGIT.findall(value)) <= 15


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _is_ssn(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


class _NumericFormat(NamedTuple):
    kind: str
    pattern: re.Pattern
    check: Callable[[str], bool | None] = lambda value: None


# Each pattern starts with a character class, ahead of any lookbehind, so the search can skip fast.
_NUMERIC_FORMATS = (
    _NumericFormat(
        "ip", re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"), _is_ip_address
    ),
    _NumericFormat("card", re.compile(r"[0-9](?:[ -]?[0-9]){8,}+"), _is_card),
    _NumericFormat("phone", re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
    _NumericFormat(
        "local_phone",
        re.compile(
            r"[(0-9](?<![\w.-].)[0-9]{2,3}(?:\) ?|[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])"
        ),
        _is_phone,
    ),
    _NumericFormat(
        "social_number",
        re.compile(r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        _is_ssn,
    ),
    _NumericFormat(
        "bank_account",
        re.compile(
            r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
        ),
        _is_iban,
    ),
    _NumericFormat(
        "street", re.compile(r"[0-9](?<![\w.-].)[0-9]{0,4}(?: [A-Z][a-z]{1,20}){2,4}\b")
    ),
)
# Match the surname in a lookahead so that three capitalised words yield both overlapping pairs.
_NAME = re.compile(r"[A-ZÀ-Ý](?<!\w.)[a-zß-ÿ]{1,20}+ (?=([A-ZÀ-Ý][a-zß-ÿ]{1,20})\b)")


def candidate_spans(text: Column) -> Column:
    """Return the candidate spans in each text, with code point offsets and surrounding context.

    ``valid`` is the result of the span's format validator, or null if the format has none.
    """

    def find_candidates(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_spans_with_context(text or "") for text in texts.to_pylist()],
            _CANDIDATES_TYPE,
        )

    return make_sliced_udf(find_candidates, _CANDIDATES_TYPE)(text)


def _spans_with_context(text: str) -> list[tuple]:
    return [
        (kind, start, end, valid, text[start:end])
        + (text[max(0, start - CONTEXT_CHARS) : start], text[end : end + CONTEXT_CHARS])
        for kind, start, end, valid in _find_spans(text)
    ]


def _find_spans(text: str) -> Iterator[tuple[str, int, int, bool | None]]:
    min_start = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        if start < domain.start():
            yield "email", start, domain.end(), True
        min_start = domain.end() if start < domain.start() else start + 1
    if any(digit in text for digit in string.digits):
        for fmt in _NUMERIC_FORMATS:
            for match in fmt.pattern.finditer(text):
                yield fmt.kind, match.start(), match.end(), fmt.check(match[0])
    for match in _NAME.finditer(text):
        yield "name", match.start(), match.end(1), None
