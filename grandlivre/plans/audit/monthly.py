"""Write the audit file in monthly partitions so an interrupted run can resume."""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from itertools import batched, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    last_day,
    length,
    lit,
)

from grandlivre.functions.amounts import sum_amounts
from grandlivre.functions.dates import format_year_month, month_start
from grandlivre.functions.text import concat_null_as_empty
from grandlivre.operators.evaluation import fingerprint, ensure_parallelism
from grandlivre.operators.profiles import CURRENT
from grandlivre.schemas import AUDIT_COLUMNS, AUDIT_SCHEMA, LABEL_RULES, LABELS
from grandlivre.sinks.commits import Commits
from grandlivre.sinks.folders import Folder
from grandlivre.sinks.publishing import publish_table
from grandlivre.sources.books import Books
from grandlivre.workspace import output_folder

UNDATED = "none"


def month_of_entry(date_column: Column | str = "EcritureDate") -> Column:
    """Return an entry's ``month`` partition value: yyyy-MM, or ``UNDATED`` for a null date."""
    return coalesce(format_year_month(date_column), lit(UNDATED)).alias("month")


class MonthlyAuditFile:
    """An audit file partitioned by month. A month is visible once its batch is committed."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._commits = Commits(self._folder)

    def complete_months(self) -> dict[str, str]:
        """Return the partition path of each committed month."""
        batch_dirs = self._commits.state().get("months", {})
        return {
            month: self._folder / f"{name}/month={month}"
            for month, name in batch_dirs.items()
        }

    def read(self) -> DataFrame:
        """Read the entries of all committed months."""
        reader = self._spark.read.schema(AUDIT_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*self.complete_months().values())

    def resume(
        self,
        entries: DataFrame,
        input_fingerprint: str,
        steps: int = 12,
        stop_after: int | None = None,
    ) -> None:
        """Write the uncommitted months of ``entries`` in up to ``steps`` batches, one commit each.

        ``input_fingerprint`` identifies the source data and must match that of earlier commits.
        A failure loses only the current batch. ``stop_after`` limits the batches in this run.
        """
        state = {"inputs": input_fingerprint, "months": {}} | self._commits.state()
        if state["inputs"] != input_fingerprint:
            raise ValueError(
                f"{self._folder.path} was begun from other inputs; use a new folder"
            )
        month_starts = entries.select(
            month_start("EcritureDate").alias("start")
        ).distinct()
        months = {
            row.month for row in month_starts.select(month_of_entry("start")).collect()
        }
        pending = sorted(months - state["months"].keys())
        for batch in islice(
            batched(pending, max(1, math.ceil(len(pending) / steps))), stop_after
        ):
            batch_df = entries.filter(_in_months(batch)).select(
                *AUDIT_COLUMNS, month_of_entry()
            )
            batch_dir = f"step-{batch[0]}-{uuid.uuid4().hex[:8]}"
            # Rebalance so that a small month gets one file and a large one is split across tasks.
            batch_df.hint("rebalance", "month").write.partitionBy("month").parquet(
                self._folder / batch_dir
            )
            state["months"] |= dict.fromkeys(batch, batch_dir)
            self._commits.commit(state)


def _in_months(months: Sequence[str]) -> Column:
    """Build a filter for ``months`` (sorted ascending), with date bounds for predicate pushdown."""
    entry_date = col("EcritureDate")
    in_bounds = entry_date.isNull() & lit(UNDATED in months)
    if month_starts := [
        lit(month).cast("date") for month in months if month != UNDATED
    ]:
        in_bounds |= entry_date.between(month_starts[0], last_day(month_starts[-1]))
    return in_bounds & month_of_entry().isin(*months)


def control_totals(entries: DataFrame) -> DataFrame:
    """Compute monthly line and document counts, and total debits, credits and label length."""
    return entries.groupBy(month_of_entry()).agg(
        count("*").alias("lines"),
        count_distinct("EcritureNum").alias("documents"),
        sum_amounts("Debit").alias("debit"),
        sum_amounts("Credit").alias("credit"),
        F.sum(length(concat_null_as_empty(*map(col, LABELS)))).alias("label_length"),
    )


def audit_file_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, num_runs: int = 2
) -> DataFrame:
    """Write the audit file by month over several runs, and publish its control totals.

    Each run stops after one batch of months. The next resumes from the committed state alone, as
    it would after a crash. Resuming fails if the ledger, lookup tables or rules have changed.
    """
    books = Books(spark, data_dir)
    output_path = output_folder(spark, "audit_file_restart", output_dir)
    entries = CURRENT.entries(
        ensure_parallelism(books.lines, books.posted), books.maps, books.rules()
    )
    monthly_file = MonthlyAuditFile(spark, f"{output_path}/months")
    maps = books.accounts, books.headers, books.codes, books.vendors
    input_fingerprint = fingerprint(
        books.posted, books.parked, *maps, books.read(LABEL_RULES)
    )
    for remaining_runs in range(num_runs, 0, -1):
        monthly_file.resume(
            entries, input_fingerprint, steps=remaining_runs, stop_after=1
        )
    return publish_table(
        control_totals(monthly_file.read()), f"{output_path}/control_totals"
    )
