"""Structured Streaming versions of the usage ingest, the hourly profile and the guarded load."""
