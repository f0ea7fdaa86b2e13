"""Structured Streaming queries that incrementally update stored tables and resume from their checkpoints."""
