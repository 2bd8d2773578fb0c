"""Structured Streaming jobs that process trip files as they arrive."""
