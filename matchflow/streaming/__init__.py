"""Structured Streaming jobs over the live match-event feed."""
