"""Structured Streaming jobs over arriving registration files."""
