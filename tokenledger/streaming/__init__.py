"""Structured Streaming jobs: ledger state from stored events, indexing of raw logs."""
