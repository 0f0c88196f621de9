"""Structured Streaming jobs over landed activity records."""
