"""Structured Streaming jobs over landing folders, run with ``availableNow``."""
