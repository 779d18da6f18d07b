"""Change detection between full snapshots ("packs") of a keyed table."""
