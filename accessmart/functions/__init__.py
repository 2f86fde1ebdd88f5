"""Column expressions composed of Spark built-in functions; none raises on invalid values."""
