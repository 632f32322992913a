"""Structured Streaming jobs over install events."""
