"""Structured Streaming jobs. All guarantee exactly-once output across restarts."""
