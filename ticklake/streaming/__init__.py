"""Structured Streaming jobs with checkpoints and bounded state."""
