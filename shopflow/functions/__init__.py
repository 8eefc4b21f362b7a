"""Column expressions shared by the operators: JSON values, timestamps, URLs,
ids and HS256 tokens. All are built from Spark's native functions."""
