"""Structured Streaming jobs over arriving lake files and fetched posts."""
