"""Vectorised kernels that run inside Spark tasks, on one size-bounded shard at a time."""
