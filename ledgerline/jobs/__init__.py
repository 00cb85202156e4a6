"""Batch jobs that modify a warehouse. Each job is safe to rerun after an interruption."""
