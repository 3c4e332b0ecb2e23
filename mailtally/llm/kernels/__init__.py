"""NumPy kernels that process a single batch, tile or shard within a Spark task."""
