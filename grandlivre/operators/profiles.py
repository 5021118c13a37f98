"""Current and legacy profiles for transforming ledger lines into finalized audit entries."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from grandlivre.operators import labels, layout
from grandlivre.operators.joins import fit_in_broadcast
from grandlivre.operators.lookups import Maps, with_vendor_columns_adaptive
from grandlivre.operators.ordering import (
    document_order,
    partition_by_document,
    sort_entries,
)
from grandlivre.rulebook import RuleBook
from grandlivre.schemas import AUDIT_COLUMNS, LEGACY_AUDIT_COLUMNS
from grandlivre.workspace import materialize


@dataclass(frozen=True)
class Profile:
    """Steps to populate audit columns and finalize labels. ``name`` selects the rewrite rules."""

    name: str
    fill: Callable[[DataFrame, Maps], DataFrame]
    finish: Callable[[DataFrame, RuleBook, DataFrame], DataFrame]
    columns: Sequence[str]

    def entries(self, lines: DataFrame, maps: Maps, rules: RuleBook) -> DataFrame:
        """Add the finalized audit columns to ledger lines. Also supports streaming DataFrames."""
        return self._after_vendors(
            with_vendor_columns_adaptive(lines, maps.vendors), maps, rules
        )

    def sorted_entries(
        self, lines: DataFrame, maps: Maps, rules: RuleBook
    ) -> DataFrame:
        """Return only the finalized audit columns, sorted by document number.

        Lines are range-partitioned while still narrow, but after the vendor join: the vendor table
        grows with the ledger and may need its own shuffle. All later steps preserve the
        partitioning, provided that the other lookup tables are small enough to broadcast.
        """
        with_vendors = with_vendor_columns_adaptive(lines, maps.vendors)
        fixed_size_maps = (maps.accounts, maps.headers, maps.codes)
        if fit_in_broadcast(*fixed_size_maps):
            broadcast_maps = Maps(
                *map(broadcast, fixed_size_maps), maps.vendors, maps.unmapped_prefix
            )
            partitioned = partition_by_document(with_vendors, like=lines)
            finalized = self._after_vendors(partitioned, broadcast_maps, rules)
            ordered = finalized.sortWithinPartitions(document_order())
        else:
            finalized = self._after_vendors(with_vendors, maps, rules)
            ordered = sort_entries(
                materialize(finalized.select("doc_number", *self.columns))
            )
        return layout.final_columns(ordered, self.columns)

    def _after_vendors(
        self, with_vendors: DataFrame, maps: Maps, rules: RuleBook
    ) -> DataFrame:
        return self.finish(self.fill(with_vendors, maps), rules, maps.codes)


def _translate_and_clean(
    entries: DataFrame, rules: RuleBook, codes: DataFrame
) -> DataFrame:
    return labels.clean_entry_labels(labels.translate(entries, rules, codes), codes)


CURRENT = Profile("current", layout.fill_columns, _translate_and_clean, AUDIT_COLUMNS)
LEGACY = Profile(
    "legacy", layout.fill_legacy_columns, labels.translate_legacy, LEGACY_AUDIT_COLUMNS
)
