"""Column functions using only native Spark expressions. Bad input yields null, never an error."""
