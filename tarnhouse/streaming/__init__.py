"""Incremental promotion with Structured Streaming."""
