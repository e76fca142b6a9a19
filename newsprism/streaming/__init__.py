"""Structured Streaming jobs over a landing folder of the fetch log."""
