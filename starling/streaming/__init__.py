"""Structured Streaming jobs: file-stream ingest and continuously updated tables."""
