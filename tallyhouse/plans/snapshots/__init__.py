"""Named queries over the fact history tables."""
