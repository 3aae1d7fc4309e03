"""Batch jobs that read input paths and write outputs. All are safe to rerun after a failure."""
