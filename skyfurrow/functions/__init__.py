"""Column functions built entirely from native Spark expressions."""
