"""Batch jobs for landed files: decompression, validation, staging and reporting directly on raw files."""
