"""Structured Streaming versions of the log analyses and the record diff."""
