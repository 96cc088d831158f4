"""Readers and writers: raw exports, definition tables, saved tables, report sinks."""
