"""Structured Streaming versions of the link counts, capture day counts and
link extraction."""
