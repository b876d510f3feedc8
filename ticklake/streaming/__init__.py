"""Structured Streaming jobs that produce to or consume from the tick topic."""
