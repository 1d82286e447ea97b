"""Ingest a run's watchlist and API responses into the landing zone as raw rows."""
