"""Structured Streaming jobs that apply every micro-batch to a store exactly once."""
