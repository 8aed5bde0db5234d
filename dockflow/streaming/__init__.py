"""Structured Streaming jobs: ingest, publish, thinning and monitoring."""
