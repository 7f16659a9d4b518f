"""Streaming jobs over rating files as they arrive."""
