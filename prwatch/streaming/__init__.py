"""Structured Streaming jobs: request scoring, windowed request counts, feed upserts and feed scoring."""
