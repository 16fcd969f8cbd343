"""Structured Streaming versions of the incremental counts."""
