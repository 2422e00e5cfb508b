"""Structured Streaming jobs over financing rows arriving in update-time order."""
