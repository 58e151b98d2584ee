"""Structured Streaming jobs over arriving pairs, with checkpointed state."""
