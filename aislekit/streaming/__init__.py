"""Structured Streaming jobs: incremental loads with checkpoints."""
