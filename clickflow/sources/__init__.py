"""Readers: project tables, the export folder listing, and the daily CSV exports."""
