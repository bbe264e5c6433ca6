"""DataFrame operators: site aggregation, labels, sampling, metrics, neighbours and fits."""
