"""Structured Streaming versions of the change rules."""
