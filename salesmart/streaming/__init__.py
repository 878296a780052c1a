"""Structured Streaming jobs over the landing zone of order lines."""
