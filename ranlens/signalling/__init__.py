"""DataFrame transformations for core-network signalling events."""
