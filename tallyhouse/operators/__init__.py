"""General DataFrame transformations: constraints, merges, skew-safe joins and window functions."""
