"""Structured Streaming jobs over arriving match files and pick requests."""
