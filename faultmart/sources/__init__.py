"""Input sources and table storage."""
