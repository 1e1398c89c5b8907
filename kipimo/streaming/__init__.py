"""Structured Streaming jobs over arriving monthly returns."""
