"""Structured Streaming jobs over the raw bar feed."""
