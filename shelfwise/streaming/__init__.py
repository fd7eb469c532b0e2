"""Structured Streaming jobs: incremental load and continuously updated reports."""
