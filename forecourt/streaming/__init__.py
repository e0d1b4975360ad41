"""Structured Streaming jobs that incrementally merge incoming files into tables."""
