"""Incrementally update a stored audit table after account or vendor mappings change."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from grandlivre.functions.text import whole_cell_ampersand
from grandlivre.operators.joins import broadcast_if_small, split_by_match
from grandlivre.operators.layout import transform
from grandlivre.operators.lookups import Maps
from grandlivre.operators.profiles import CURRENT
from grandlivre.rulebook import RuleBook
from grandlivre.schemas import AUDIT_SCHEMA, POSTED, TEXT
from grandlivre.sinks.stored_table import ADD, REPLACE, StoredTable, with_effect
from grandlivre.workspace import materialize

# Lines with the same GL and offset accounts map identically, so they are corrected together.
_KEY_COLUMNS = ("gl_account", "offset_acct")
_MAPPED_COLUMNS = ("CompteNum", "CompteLib", "CompAuxLib")
_LOGGED_COLUMNS = (*_MAPPED_COLUMNS, "EcritureLib")
_LOG_SCHEMA = StructType(
    [AUDIT_SCHEMA[name] for name in ("EcritureNum", "Debit", "Credit")]
    + [
        StructField(f"{prefix}_{name}", TEXT)
        for name in _LOGGED_COLUMNS
        for prefix in ("old", "new")
    ]
)


class CorrectableAuditTable:
    """Audit entries stored with their source columns, plus a change log of corrections."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = StructType(POSTED.schema.fields + AUDIT_SCHEMA.fields)
        self.entries = StoredTable(spark, f"{path}/entries", schema, _KEY_COLUMNS)
        self.change_log = StoredTable(
            spark, f"{path}/change_log", _LOG_SCHEMA, ["EcritureNum"]
        )

    def build(self, lines: DataFrame, maps: Maps, rules: RuleBook) -> None:
        """Overwrite the table with audit entries built from ledger lines."""
        self.entries.replace(CURRENT.entries(lines, maps, rules))

    def remap(self, maps: Maps, rules: RuleBook) -> bool:
        """Recompute and log only the lines whose mapping changed. Return whether there were any.

        Change detection scans five narrow columns. Only affected buckets are then read in full, and
        unaffected keys are filtered out before any lookup. The change log is committed first, with
        the same tag, so retrying after a failure between the two commits logs no duplicates.
        """
        maps = replace(maps, vendors=broadcast_if_small(maps.vendors))
        stale_keys = materialize(
            _find_stale_entries(self.entries.read(), maps)
            .select(*_KEY_COLUMNS)
            .distinct()
        )
        if stale_keys.isEmpty():
            return False
        candidates, _ = split_by_match(
            self.entries.read(near=stale_keys), stale_keys, *_KEY_COLUMNS
        )
        stale_entries = _find_stale_entries(candidates, maps)
        corrected = materialize(CURRENT.finish(stale_entries, rules, maps.codes))
        tag = f"correction of {self.entries.commits.last_number()}"
        new_names = {name: f"new_{name}" for name in _LOGGED_COLUMNS}
        changes = corrected.filter(_any_changed(*_MAPPED_COLUMNS)).withColumnsRenamed(
            new_names
        )
        self.change_log.merge(with_effect(changes, ADD), tag)
        return self.entries.merge(with_effect(corrected, REPLACE), tag)


def _find_stale_entries(entries: DataFrame, maps: Maps) -> DataFrame:
    old_columns = {
        f"old_{name}": col(name) for name in (*_LOGGED_COLUMNS, "CompAuxNum")
    }
    remapped = transform(entries.withColumns(old_columns), maps)
    return remapped.filter(_any_changed("CompteNum", "CompteLib", "CompAuxNum"))


def _any_changed(*columns: str) -> Column:
    return reduce(
        or_,
        [~whole_cell_ampersand(col(c)).eqNullSafe(col(f"old_{c}")) for c in columns],
    )
