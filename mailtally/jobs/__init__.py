"""Batch jobs that modify stored tables. Every job is safe to interrupt and rerun."""
