"""Readers for topic logs, broker streams and stored tables."""
