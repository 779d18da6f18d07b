"""Sales reports and maintenance of their source tables."""
