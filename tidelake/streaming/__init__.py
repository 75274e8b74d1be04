"""Structured Streaming jobs over arriving landing files."""
