"""Column expressions built from native Spark functions, without Python UDFs."""
