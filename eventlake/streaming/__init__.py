"""Structured Streaming jobs: lake ingestion, debug taps, fan-out, consumer, sign-up load."""
