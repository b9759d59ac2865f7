"""Structured Streaming jobs over arriving files of plant readings and alerts."""
