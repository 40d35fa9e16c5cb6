"""DataFrame operators of the load and the checks: screening, keys, ranks, dimensions, merges, quality."""
