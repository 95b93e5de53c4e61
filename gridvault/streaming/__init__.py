"""Structured Streaming loads: telemetry upserts, the master change feed and windowed statistics."""
