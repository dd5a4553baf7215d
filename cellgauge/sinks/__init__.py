"""Parquet sinks that stay consistent if a job is interrupted. They never delete or overwrite files."""
