"""Streaming: Structured Streaming jobs that keep the trip tables current."""
