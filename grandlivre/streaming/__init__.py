"""Structured Streaming jobs that process ledger files as they arrive.

No job sets a watermark, because late-arriving accounting lines must never be dropped.
"""
