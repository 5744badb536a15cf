"""Structured Streaming jobs that incrementally update tables as comments arrive."""
