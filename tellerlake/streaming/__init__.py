"""Restartable Structured Streaming jobs that handle arbitrarily late data."""
