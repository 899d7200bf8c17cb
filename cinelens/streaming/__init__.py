"""Structured Streaming versions of the running aggregates and of the pair similarity."""
