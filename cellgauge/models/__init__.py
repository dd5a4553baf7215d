"""Models of baseline network behaviour. Training saves each model to a path, and scoring loads it from there."""

from datetime import UTC, datetime

# Default training cutoff (exclusive) for the built-in jobs.
TRAIN_UNTIL = datetime(2025, 3, 11, tzinfo=UTC)
