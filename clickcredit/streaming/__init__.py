"""Structured Streaming jobs: topic sources, dedup sinks and streaming attribution."""
