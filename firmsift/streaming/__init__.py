"""Structured Streaming jobs that incrementally update tables as fetches, sheets and company rows arrive."""
