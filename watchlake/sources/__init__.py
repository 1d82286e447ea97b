"""Schema definitions, readers for collector input, and data lake tables."""
