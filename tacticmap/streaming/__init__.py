"""Structured Streaming jobs that keep tables current as alerts arrive."""
