"""NumPy kernels that process one size-bounded batch at a time. Spark handles partitioning, shuffles and joins."""
