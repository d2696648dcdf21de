"""Column -> Column helpers. All are built-in Spark expressions (no Python UDF)."""
