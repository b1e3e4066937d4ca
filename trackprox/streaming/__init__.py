"""Structured Streaming jobs over a live position feed."""
