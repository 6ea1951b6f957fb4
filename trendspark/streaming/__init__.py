"""Structured Streaming jobs over the keyword event feed."""
