"""Structured Streaming jobs over trip files and raw trip-line files as they arrive."""
