"""Structured Streaming jobs: landed objects as a file stream, and the latest
listing per barcode kept as streaming state."""
