"""Column expressions built only from built-in Spark SQL functions."""
