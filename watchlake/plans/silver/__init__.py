"""Idempotent loading of raw rows into a typed snapshot history."""
