"""Batch jobs that modify a store or the log. Each is safe to rerun after a failure."""
