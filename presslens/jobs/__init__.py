"""Batch jobs that read stored inputs and write results. Each is safe to interrupt and rerun."""
