"""Shared file source, lifecycle management and exactly-once sinks for streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from grandlivre.operators.evaluation import cached
from grandlivre.schemas import Table
from grandlivre.session import lent_settings
from grandlivre.sinks.stored_table import REMOVE, REPLACE, StoredTable, with_effect

# State grows with the number of documents, so keep it on disk and checkpoint only the changelog.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# By default, Spark silently skips files more than a week older than the newest file it has seen.
_UNLIMITED_FILE_AGE = "365000d"


def read_file_stream(
    spark: SparkSession, folder: str, table: Table, max_files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder, regardless of modification time."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=max_files_per_batch, maxFileAge=_UNLIMITED_FILE_AGE
    )
    return reader.schema(table.schema).parquet(folder)


@dataclass(frozen=True)
class StreamJob:
    """Stream writers and a ``read`` function for their output. Runs resume from the checkpoint.

    ``state_partitions`` is fixed on the first run and defaults to the shuffle partition count.
    """

    spark: SparkSession
    writers: Sequence[DataStreamWriter]
    read: Callable[[], DataFrame]

    def start(
        self, interval: str, state_partitions: int | None = None
    ) -> list[StreamingQuery]:
        """Start the queries in the background with a trigger interval such as '1 minute'."""
        with _temporary_state_settings(self.spark, state_partitions):
            return [
                writer.trigger(processingTime=interval).start()
                for writer in self.writers
            ]

    def drain(self, state_partitions: int | None = None) -> None:
        """Process all currently available data, then stop."""
        with _temporary_state_settings(self.spark, state_partitions):
            queries = [
                writer.trigger(availableNow=True).start() for writer in self.writers
            ]
        for query in queries:
            query.awaitTermination()


def append_to_table(df: DataFrame, folder: str, *partition_cols: str) -> StreamJob:
    """Build a job that appends each streamed row exactly once to a Parquet table in ``folder``."""
    spark, path = df.sparkSession, f"{folder}/table"
    writer = df.writeStream.format("parquet").partitionBy(*partition_cols)
    writer = writer.options(path=path, checkpointLocation=f"{folder}/checkpoint")
    return StreamJob(
        spark, [writer], lambda: spark.read.schema(df.schema).parquet(path)
    )


def upsert_to_table(
    agg_df: DataFrame,
    folder: str,
    key_cols: Sequence[str],
    withdrawn: Column | None = None,
    after_batch: Callable[[DataFrame], object] | None = None,
) -> StreamJob:
    """Build a job that merges the updated rows of a streaming aggregation into a stored table.

    Rows are upserted by key, or deleted if they match the ``withdrawn`` condition. ``after_batch``
    is called with the full table. Merges are idempotent: a batch replayed after a restart is not
    applied twice.
    """
    spark = agg_df.sparkSession
    table = StoredTable(spark, f"{folder}/table", agg_df.schema, key_cols)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_tag = (
            f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}.{batch_id}"
        )
        if withdrawn is not None:
            merge_action = when(withdrawn, REMOVE).otherwise(REPLACE)
            with cached(with_effect(batch_df, merge_action)) as changes_df:
                # Force full evaluation: aggregation state only advances for computed partitions.
                changes_df.count()
                table.merge(table.without_idle_removals(changes_df), batch_tag)
        elif not table.merge(with_effect(batch_df, REPLACE), batch_tag):
            batch_df.write.format("noop").mode("append").save()
        if after_batch is not None:
            after_batch(table.read())

    writer = agg_df.writeStream.outputMode("update").foreachBatch(merge_batch)
    return StreamJob(
        spark, [writer.options(checkpointLocation=f"{folder}/checkpoint")], table.read
    )


def _temporary_state_settings(
    spark: SparkSession, num_partitions: int | None
) -> AbstractContextManager:
    """Temporarily apply defaults for unset state store settings; queries copy them at startup."""
    settings = {
        name: spark.conf.get(name, value) for name, value in STATE_SETTINGS.items()
    }
    if num_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(num_partitions)
    return lent_settings(spark, settings)
