"""Structured Streaming jobs: ingest, ledger, export, readiness and resolve as captures arrive."""
