"""Structured Streaming versions of the delivery processing."""
