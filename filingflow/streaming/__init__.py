"""Structured Streaming jobs over landed API responses as they arrive."""
