"""Validate general-ledger exports and convert them to a French statutory audit file with Spark."""

__version__ = "0.1.0"
