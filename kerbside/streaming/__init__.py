"""Structured Streaming jobs that incrementally update tables as pings arrive."""
