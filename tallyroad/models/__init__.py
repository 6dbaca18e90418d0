"""Models that are trained on back-office tables, persisted, and validated on held-out data."""
