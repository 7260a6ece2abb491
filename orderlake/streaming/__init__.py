"""Structured Streaming jobs over daily order files as they land."""
