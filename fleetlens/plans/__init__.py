"""End-to-end jobs. Each takes ``(spark, data_root, ...)`` with documented defaults and returns a DataFrame."""
