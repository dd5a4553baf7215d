"""Tracking of landed files: backups, backup names, duplicate deliveries and unprocessed files."""
