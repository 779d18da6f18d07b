"""Input table schemas and readers, output table storage and shared scratch space."""
