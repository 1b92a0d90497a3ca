"""Structured Streaming jobs over the impression table as it arrives."""
