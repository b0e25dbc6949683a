"""Models trained on warehouse data, each evaluated on held-out data."""
