"""Sequential text rewriting: each rule is applied to the output of the previous rules.

A ``literal`` or ``regex`` rule replaces all matches with a literal string. A ``mark`` starts a
dictionary by taking a snapshot of the current text. A ``masked`` or ``masked_regex`` rule applies
only if it also matches that snapshot, so entries in a dictionary do not trigger one another.

Short rule lists compile to nested built-in expressions. With hundreds of rules, evaluating each in
turn spends nearly all the time on non-matching rules. Long lists therefore run as an Arrow UDF that
finds candidate rules in a single Aho-Corasick scan and caches results for repeated strings.
Patterns always follow Python regex semantics, regardless of the number of rules.
"""

from __future__ import annotations

import re
import sys
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import cached_property, lru_cache, partial
from itertools import accumulate
from operator import methodcaller
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, regexp_replace
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KINDS = ("literal", "regex", "mark", "masked", "masked_regex")
MAX_NESTED_RULES = 40
_TEXT_CACHE_SIZE = 30_000


class Rule(NamedTuple):
    """A rewrite rule; ``seq`` is its position in the execution order."""

    seq: int
    kind: str
    pattern: str
    replacement: str

    @property
    def is_regex(self) -> bool:
        return self.kind in ("regex", "masked_regex")

    @property
    def is_masked(self) -> bool:
        return self.kind in ("masked", "masked_regex")

    @property
    def is_plain(self) -> bool:
        """Whether the pattern uses only literals, '.', '+' and groups, which port to Java."""
        return not (self.is_regex and re.search(r"[\\\[{?*|^$]", self.pattern))

    @property
    def anchor(self) -> str:
        """A literal substring present in every match, or empty if none is guaranteed."""
        if not self.is_regex:
            return self.pattern
        return max(re.split(r"[.+()]", self.pattern), key=len) if self.is_plain else ""

    @property
    def jvm_regex(self) -> str:
        """The pattern for Spark's built-in regex functions, where '.' excludes only line feeds."""
        return f"(?dU){self.pattern}" if self.is_regex else re.escape(self.pattern)

    def matches(self, text: str) -> bool:
        """Check whether the pattern occurs anywhere in the text."""
        return (
            bool(re.search(self.pattern, text))
            if self.is_regex
            else self.pattern in text
        )

    def replacer(self) -> Callable[[str], str]:
        """Return a function that replaces all matches in a string."""
        if self.is_regex:
            return partial(
                re.compile(self.pattern).sub, self.replacement.replace("\\", "\\\\")
            )
        return methodcaller("replace", self.pattern, self.replacement)


def rewrite(text: Column, rules: Sequence[Rule]) -> Column:
    """Apply all rules to the text in the given order."""
    if len(rules) > MAX_NESTED_RULES or any(
        r.is_masked or not r.is_plain for r in rules
    ):
        return _make_cached_text_udf(_RuleIndex(rules).rewritten, pa.string())(text)
    for rule in rules:
        if rule.kind == "literal":
            text = F.replace(text, lit(rule.pattern), lit(rule.replacement))
        elif rule.kind == "regex":
            escaped_replacement = re.sub(r"[\\$]", r"\\\g<0>", rule.replacement)
            text = regexp_replace(text, rule.jvm_regex, escaped_replacement)
    return text


def rewrite_steps(text: Column, rules: Sequence[Rule]) -> Column:
    """Return an ordered array of ``(seq, text_after)``, one per rule that changes the text."""
    step_type = pa.struct([("seq", pa.int64()), ("text_after", pa.string())])
    return _make_cached_text_udf(_RuleIndex(rules).steps, pa.list_(step_type))(text)


def rewrite_passes(text: Column, rules: Sequence[Rule], max_passes: int) -> Column:
    """Rewrite until a fixed point or ``max_passes``, returning an array of each changed result."""
    run_passes = partial(_RuleIndex(rules).passes, max_passes=max_passes)
    return _make_cached_text_udf(run_passes, pa.list_(pa.string()))(text)


def matching_rules(text: Column, rules: Sequence[Rule]) -> Column:
    """Return an array with the ``seq`` of each rule whose pattern matches the original text."""
    return _make_cached_text_udf(_RuleIndex(rules).matching, pa.list_(pa.int64()))(text)


def _make_cached_text_udf(
    func: Callable[[str], object], result_type: pa.DataType
) -> Callable:
    def apply_rules(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        results = [
            func(text) for text in encoded.dictionary.to_numpy(zero_copy_only=False)
        ]
        return pa.array(results, result_type).take(encoded.indices)

    return arrow_udf(apply_rules, from_arrow_type(result_type))


class _RuleIndex:
    """Aho-Corasick index of rules by required substring, used to skip rules that cannot match."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        dictionary_ids = accumulate(int(rule.kind == "mark") for rule in rules)
        self._rules = [
            (r, r.is_masked, r.replacer(), d) for r, d in zip(rules, dictionary_ids)
        ]
        # Rules with no anchor are indexed under a line feed, which is appended to all scanned text.
        indices_by_anchor = defaultdict(list, {"\n": []})
        for index, rule in enumerate(rules):
            if rule.kind != "mark":
                indices_by_anchor[rule.anchor or "\n"].append(index)
        self._anchors = ahocorasick.Automaton()
        for anchor, rule_indices in indices_by_anchor.items():
            self._anchors.add_word(anchor, rule_indices)
        self._anchors.make_automaton()

    def _candidates(self, text: str, after: int) -> list[int]:
        matches = self._anchors.iter(text + "\n")
        return [
            index
            for _, rule_indices in matches
            for index in rule_indices
            if index > after
        ]

    def matching(self, text: str) -> list[int]:
        rules = {self._rules[index][0] for index in self._candidates(text, after=-1)}
        return sorted(rule.seq for rule in rules if rule.matches(text))

    def steps(self, text: str) -> list[tuple[int, str]]:
        steps = []
        index = -1
        current_dictionary_id = 0
        snapshot = text
        while candidates := self._candidates(text, index):
            index = min(candidates)
            rule, is_masked, replace, dictionary_id = self._rules[index]
            if dictionary_id != current_dictionary_id:
                current_dictionary_id = dictionary_id
                snapshot = text
            if (not is_masked or rule.matches(snapshot)) and (
                new_text := replace(text)
            ) != text:
                text = new_text
                steps.append((rule.seq, text))
        return steps

    @cached_property
    def _recent_steps(self) -> Callable[[str], list[tuple[int, str]]]:
        return lru_cache(_TEXT_CACHE_SIZE)(self.steps)

    def rewritten(self, text: str) -> str:
        steps = self._recent_steps(text)
        return steps[-1][1] if steps else text

    def passes(self, text: str, max_passes: int) -> list[str]:
        results = []
        while len(results) < max_passes and (result := self.rewritten(text)) != text:
            results.append(result)
            text = result
        return results
