"""Structured Streaming jobs that incrementally update stored results as rows arrive."""
