"""Structured Streaming jobs over workbooks as they land."""
