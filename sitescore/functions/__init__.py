"""Column expressions: derived signal features, clipping, thresholds and model scores."""
