"""Structured Streaming and incremental jobs."""
