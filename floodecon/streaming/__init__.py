"""Incremental landing jobs over flood cell files, with checkpointed state."""
