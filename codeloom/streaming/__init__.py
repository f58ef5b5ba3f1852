"""Structured Streaming jobs: metadata upserts, graph ingest, de-duplication, windows."""
