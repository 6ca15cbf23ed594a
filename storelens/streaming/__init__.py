"""Structured Streaming jobs: exactly-once pageview table, session upserts, live counts."""
