"""Test helpers: row comparison, input builders and pure-Python reference implementations."""
