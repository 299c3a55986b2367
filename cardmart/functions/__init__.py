"""Column expressions built on native Spark functions. Invalid input yields null, not an error."""
