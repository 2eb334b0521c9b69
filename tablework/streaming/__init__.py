"""Structured Streaming loads built on the batch sinks."""
