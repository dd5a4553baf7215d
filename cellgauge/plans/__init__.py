"""Batch reports and table maintenance jobs, organised by subject area."""
