"""Column functions for JSON values, field types and monetary amounts, using only Spark built-in functions."""
