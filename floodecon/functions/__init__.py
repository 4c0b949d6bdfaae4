"""Column-expression helpers: geometry, labels and names."""
