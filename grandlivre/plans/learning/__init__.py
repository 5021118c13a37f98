"""Suggestions learned from ledger data, intended for manual review."""
