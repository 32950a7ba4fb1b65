"""Structured Streaming jobs. Each ``start`` function or method returns its running query."""
