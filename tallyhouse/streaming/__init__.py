"""Structured Streaming jobs that incrementally update warehouse tables from live feeds."""
