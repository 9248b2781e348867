"""Structured Streaming jobs: continuous ingest and live monitors."""
