"""Structured Streaming jobs that incrementally update lakehouse and dashboard tables."""
