"""Structured Streaming jobs over arriving admission lines."""
