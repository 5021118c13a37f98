"""Loading, validation and ordering of a profile's rewrite rules."""

from __future__ import annotations

import csv
import logging
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import IntEnum
from importlib.resources import files

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from grandlivre.functions.rewrite import KINDS, Rule
from grandlivre.schemas import LABELS

log = logging.getLogger(__name__)

# Rules are hand-written configuration serialized with every task, so cap their number.
MAX_RULES = 200_000


class Phase(IntEnum):
    """When a rule runs: on the raw label, after journal code expansion, or after uppercasing."""

    MAIN = 1
    REPAIRS = 2
    POLISH = 3


@dataclass(frozen=True)
class RuleBook:
    """Rule lists keyed by target label and phase."""

    lists: Mapping[tuple[str, Phase], Sequence[Rule]]

    def of(self, target: str, phase: Phase = Phase.MAIN) -> Sequence[Rule]:
        """Return the rules for a target label and phase, in the order they are applied."""
        return self.lists.get((target, phase), ())

    @classmethod
    def from_table(cls, table: DataFrame, profile: str = "current") -> RuleBook:
        """Load one profile from a rule table, raising ``ValueError`` on invalid rules."""
        rows = table.filter(col("profile") == profile).limit(MAX_RULES + 1).collect()
        if len(rows) > MAX_RULES:
            raise ValueError(f"Profile {profile!r} has more than {MAX_RULES} rules")
        rule_lists = defaultdict(list)
        for row in rows:
            rule = _parse_rule(row)
            rule_lists[row.target, Phase(row.phase)].append(rule)
        return cls({key: sorted(rules) for key, rules in rule_lists.items()})

    @classmethod
    def builtin(cls, profile: str = "current") -> RuleBook:
        """Load one profile from ``vocabulary.csv``, for companies without a rule table."""
        log.warning(
            "The built-in vocabulary is partial: it holds general accounting terms only. "
            "Suppliers, dated phrases and invoice codes need a rule table."
        )
        lines = (
            (files("grandlivre") / "vocabulary.csv")
            .read_text(encoding="utf-8")
            .splitlines()
        )
        rule_lists = defaultdict(list)
        for seq, row in enumerate(
            csv.DictReader(line for line in lines if line[0] != "#")
        ):
            if row["profile"] in ("", profile):
                rule = Rule(seq, row["kind"], row["pattern"], row["replacement"])
                for target in row["target"].split() or LABELS:
                    rule_lists[target, Phase(int(row["phase"]))].append(rule)
        return cls(dict(rule_lists))


def _parse_rule(row: Row) -> Rule:
    rule = Rule(row.seq, row.kind, row.pattern or "", row.replacement or "")
    is_supported = (
        row.target in LABELS and row.phase in list(Phase) and rule.kind in KINDS
    )
    if (
        rule.seq is None
        or not is_supported
        or not (rule.pattern or rule.kind == "mark")
    ):
        raise ValueError(
            f"Rule {row.seq} is incomplete or of an unknown sort: {row.asDict()}"
        )
    if rule.is_regex:
        try:
            re.compile(rule.pattern)
        except re.error as error:
            raise ValueError(
                f"Rule {row.seq} has an invalid pattern: {error}"
            ) from error
    return rule
