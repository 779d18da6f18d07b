"""Named queries that validate, store and rebuild tables."""
