"""Restartable Structured Streaming jobs, one for each layer of the warehouse."""
