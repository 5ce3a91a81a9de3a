"""Structured Streaming jobs over the metric point stream."""
