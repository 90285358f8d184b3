"""Table reads with declared schemas, and the writes of result tables."""
