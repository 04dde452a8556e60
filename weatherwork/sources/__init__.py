"""Readers for raw files and stored tables, and atomic table writes."""
