"""Balances and totals by account, chart class, journal and month."""
