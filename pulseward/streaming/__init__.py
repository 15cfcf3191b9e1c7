"""Structured Streaming jobs over archive uploads, the heart-rate feed and hourly features."""
