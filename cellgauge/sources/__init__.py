"""Readers and parsers for tables, landed files and topics."""
