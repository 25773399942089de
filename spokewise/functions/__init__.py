"""Column expressions for trip data, using only built-in Spark functions."""
