"""Readers of the source extracts and the raw extract files."""
