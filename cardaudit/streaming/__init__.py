"""Structured Streaming jobs over monthly dump files arriving in a folder."""
