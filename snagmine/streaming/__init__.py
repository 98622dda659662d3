"""Structured Streaming jobs that consume the topic of incoming bugs."""
