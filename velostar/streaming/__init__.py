"""Structured Streaming jobs over delivered extract files."""

__all__ = [
]
