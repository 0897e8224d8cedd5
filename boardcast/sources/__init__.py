"""Input table sources and output storage."""
