"""Vendor subledger: balances, invoices, payments and duplicate vendor detection."""
