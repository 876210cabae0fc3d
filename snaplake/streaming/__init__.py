"""Restartable Structured Streaming jobs: dump files to silver, ledger events to state."""
