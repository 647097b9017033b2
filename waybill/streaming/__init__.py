"""Structured Streaming jobs that update tables as orders, items and reviews arrive."""
