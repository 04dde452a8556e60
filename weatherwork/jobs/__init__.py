"""Batch jobs that read input paths and write output tables. Each returns its main result."""
