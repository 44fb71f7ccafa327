"""Batch jobs that apply the operators to a store. Each job is safe to interrupt and rerun."""
