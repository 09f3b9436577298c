"""Structured Streaming jobs over trip file deliveries."""
