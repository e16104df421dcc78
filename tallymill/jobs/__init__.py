"""Batch jobs that write their results to storage. Each is safe to rerun after an interruption."""
