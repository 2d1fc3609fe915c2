"""Column expressions for text, time, CSV and JSON, using Spark's built-in functions."""
