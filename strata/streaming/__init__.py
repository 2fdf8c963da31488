"""Structured Streaming jobs: files and batches processed as they land, restartable from a checkpoint."""
