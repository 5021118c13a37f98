"""Ledger audit checks: numbering, timing, duplicates and sampling."""
