"""Structured Streaming jobs over arriving weekly extracts."""
