"""Structured Streaming jobs with exact per-partition lateness and idempotent state."""
