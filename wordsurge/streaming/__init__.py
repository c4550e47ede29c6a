"""Structured Streaming jobs over the live feed and the trending table."""
