"""Structured Streaming jobs that keep cleaned tables and statistics current."""
