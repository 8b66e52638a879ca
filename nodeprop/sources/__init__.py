"""I/O for input tables, output stores, CSV files, model checkpoints and the shared workspace."""
