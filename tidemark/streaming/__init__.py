"""Structured Streaming jobs: the streaming full manifest and the snapshot change feed."""
