"""Incremental jobs on Structured Streaming with restartable, idempotent stored results."""
