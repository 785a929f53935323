"""Structured Streaming jobs that update results incrementally as export lines arrive."""
