"""Structured Streaming jobs over the tracking topic."""
