"""Data sources: recorded tables, message topics and the profile service."""
