"""Readers that turn Parquet tables, delimited exports and raw export lines into typed rows."""
