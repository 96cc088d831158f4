"""Structured Streaming jobs that keep cleaned events and reports current."""
