"""Structured Streaming jobs over a growing feed or a landing directory, with exactly-once semantics across restarts."""
