"""Column-level building blocks: every formula is a native Spark expression."""
