"""Structured Streaming jobs (``jobs``) and exactly-once batch publishing (``batches``)."""
