"""Structured Streaming jobs that process incoming shards, scores and generations."""
