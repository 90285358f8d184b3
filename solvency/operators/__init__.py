"""Operators: DataFrame-to-DataFrame steps of the scoring model."""
