"""Column expressions that use only Spark built-in functions, so they work in both batch and streaming queries."""
