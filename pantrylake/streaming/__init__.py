"""Structured Streaming jobs that consume the change feed and the store listings."""
