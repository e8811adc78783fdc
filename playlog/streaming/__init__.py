"""Structured Streaming jobs: landed files are read as they arrive."""
