"""Structured Streaming jobs over the list-update feed."""
