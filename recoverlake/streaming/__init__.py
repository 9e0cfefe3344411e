"""Structured Streaming jobs for arriving feed files."""
