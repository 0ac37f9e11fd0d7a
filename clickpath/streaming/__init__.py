"""Structured Streaming jobs over message topics and arriving export files."""
