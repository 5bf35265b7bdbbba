"""DataFrame -> DataFrame operators: aggregation shapes, ordering, graph algorithms."""
