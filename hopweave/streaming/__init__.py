"""Structured Streaming jobs that incrementally update stored tables as a graph changes."""
