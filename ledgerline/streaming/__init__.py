"""Structured Streaming jobs over arriving posting deliveries."""
