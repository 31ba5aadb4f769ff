"""Structured Streaming jobs that keep reporting tables current as rows arrive."""
