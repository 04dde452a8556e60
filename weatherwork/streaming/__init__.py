"""Structured Streaming jobs that incrementally update tables as readings and releases arrive."""
