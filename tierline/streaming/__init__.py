"""Structured Streaming jobs that write all available input to a table and then stop."""
