"""Structured Streaming jobs over the click and search logs."""
