"""Operators: DataFrame-to-DataFrame steps of the trip and weather job."""
