"""Structured Streaming jobs over landing folders of text files."""
