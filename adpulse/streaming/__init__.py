"""Structured Streaming jobs: the continuous report, ingest streams and replay."""
