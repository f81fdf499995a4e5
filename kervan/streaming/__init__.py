"""Structured Streaming jobs: replication, windowed export and running counters."""
