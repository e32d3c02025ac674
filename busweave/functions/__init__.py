"""Column-level helpers shared by the operators (pure Spark expressions)."""
