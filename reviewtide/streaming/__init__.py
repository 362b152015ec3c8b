"""Structured Streaming jobs. Each can be stopped and restarted at any time without data loss or duplicates."""
