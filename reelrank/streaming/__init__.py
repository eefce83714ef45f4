"""Structured Streaming jobs over the feed event log and the embedding pushes."""
