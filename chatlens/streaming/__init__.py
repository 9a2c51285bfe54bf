"""Structured Streaming forms of the log jobs, checkpointed and restartable."""
