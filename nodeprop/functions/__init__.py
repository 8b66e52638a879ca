"""Column expressions, and small NumPy helpers for processing Arrow batches within tasks."""
