"""Structured Streaming jobs over the listing message feed."""
