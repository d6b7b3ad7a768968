"""Structured Streaming jobs over landed training pages."""
