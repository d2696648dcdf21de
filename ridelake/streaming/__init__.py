"""Structured Streaming versions of the load."""
