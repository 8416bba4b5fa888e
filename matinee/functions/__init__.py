"""Column expressions built from native Spark functions, and small array helpers for use inside tasks."""
