"""Serving layer: dashboard views, computed for all clients and selections at once."""
