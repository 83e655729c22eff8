"""Structured Streaming jobs over the reading, weather and true-reading feeds."""
