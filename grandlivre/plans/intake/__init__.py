"""Ingestion of ledger exports: parsing, profiling, reconciliation and merging."""
