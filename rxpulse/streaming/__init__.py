"""Incremental lake loading with Structured Streaming."""
