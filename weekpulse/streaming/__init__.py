"""Structured Streaming jobs and the keyed changelog tables they keep current."""
