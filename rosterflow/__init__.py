"""Spark pipelines that ingest user profiles from a web API, through a message topic, into a keyed table."""
