"""Warehouse tables that stay consistent under replays, corrections and late-arriving data."""
