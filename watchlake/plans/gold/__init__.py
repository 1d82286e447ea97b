"""Build a star schema, with growth and current-snapshot marts, from the snapshot history."""
