"""Structured Streaming jobs whose output stays exact across restarts, duplicates and late data."""
