"""Structured Streaming jobs that keep the log tables current."""
