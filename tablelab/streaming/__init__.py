"""Structured Streaming jobs over incoming rating and text files."""
