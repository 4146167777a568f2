"""Structured Streaming jobs: landed files and fetched pages processed as they arrive."""
