"""Structured Streaming jobs for incoming trip files and the live pickup feed."""
