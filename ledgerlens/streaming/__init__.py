"""Structured Streaming jobs: continuous ledger ingestion and running totals."""
