"""Incremental jobs driven by Structured Streaming with replay-safe sinks."""
