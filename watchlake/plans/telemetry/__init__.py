"""Operational metrics for pipeline runs, API calls and lake volume."""
