"""Per-node neural network computations. See `nodeprop.operators` for neighbour aggregation."""
