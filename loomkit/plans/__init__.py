"""End-to-end batch jobs; each query takes ``(spark, base_dir)`` and returns a DataFrame."""
