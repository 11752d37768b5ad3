"""Structured Streaming jobs over the enrollment feed."""
