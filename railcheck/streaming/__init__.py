"""Structured Streaming loaders and a continuously updated quality summary."""
