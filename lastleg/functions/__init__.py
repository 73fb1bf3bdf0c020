"""Column expressions for timestamps, statuses and JSON lines, implemented with Spark's built-in functions."""
