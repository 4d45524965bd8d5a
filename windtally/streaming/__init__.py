"""Streaming jobs that update tables incrementally while the market model is still writing."""
