"""Structured Streaming forms of the jobs: continuous replay detection, session
tables, live counts and ingest, each with its own checkpoint."""
