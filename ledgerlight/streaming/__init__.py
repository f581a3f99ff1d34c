"""Structured Streaming jobs: attribution, lookup enrichment, alerts and hourly risk."""
