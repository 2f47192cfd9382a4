"""Column transformations. All use built-in Spark expressions, and none raises on malformed strings."""
