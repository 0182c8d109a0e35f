"""Structured Streaming jobs: collector, snapshot consumer, trip detector, counts."""
