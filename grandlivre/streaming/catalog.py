"""Registry of streaming jobs that can be run by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from grandlivre.schemas import EXPORT_LINES, PARKED, POSTED, VENDOR_MAP, Table
from grandlivre.sources.books import Books
from grandlivre.streaming import loading, monitors
from grandlivre.streaming.jobs import StreamJob

StreamSource = Callable[[Table], DataFrame]

# Each factory takes a function that streams a table, the static books and an output folder.
STREAMS: dict[str, Callable[[StreamSource, Books, str], StreamJob]] = {
    "audit_file": lambda read_stream, books, folder: loading.append_audit_lines(
        read_stream(POSTED), books.maps, books.rules(), folder
    ),
    "export_ingest": lambda read_stream, _, folder: loading.ingest_export_lines(
        read_stream(EXPORT_LINES), folder
    ),
    "vendor_map_upsert": lambda read_stream, _, folder: loading.upsert_vendor_map(
        read_stream(VENDOR_MAP), folder
    ),
    "balance_monitor": lambda read_stream, _, folder: monitors.monitor_balance(
        read_stream(POSTED), folder
    ),
    "unbalanced_documents": lambda read_stream, _, folder: monitors.watch_unbalanced_documents(
        read_stream(POSTED), folder
    ),
    "parked_resolution": lambda read_stream, _, folder: monitors.watch_parked_documents(
        read_stream(POSTED), read_stream(PARKED), folder
    ),
    "unmapped_accounts": lambda read_stream, books, folder: monitors.watch_unmapped_accounts(
        read_stream(POSTED), books.accounts, folder
    ),
}
