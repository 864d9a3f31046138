"""Data sinks: keyed tables, append-only journals and text dumps."""
