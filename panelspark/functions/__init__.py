"""Column expressions for numbers, periods, names and coordinates, all built from native Spark functions."""
