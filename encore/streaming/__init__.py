"""Structured Streaming queries over the listen topic: processing, feeds, archives and stateful counts."""
