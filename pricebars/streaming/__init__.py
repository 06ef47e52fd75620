"""Structured Streaming jobs over the landing area of fetched responses."""
