"""Structured Streaming jobs over the export folder."""
