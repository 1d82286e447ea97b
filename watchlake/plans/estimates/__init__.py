"""Approximate statistics for the largest tables, using mergeable fixed-size sketches per group."""
