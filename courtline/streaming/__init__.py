"""Structured Streaming jobs that keep league tables current as scrapes arrive."""
