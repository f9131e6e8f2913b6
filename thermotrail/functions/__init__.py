"""Column expressions for time, coordinates, distances and mergeable aggregates."""
