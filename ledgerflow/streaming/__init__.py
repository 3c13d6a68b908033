"""Structured Streaming jobs over landed product event files."""
