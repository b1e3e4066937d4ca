"""Column expressions used across the operators. All are native Spark expressions (no UDFs)."""
