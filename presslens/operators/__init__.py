"""Transformations that take DataFrames and return a DataFrame without writing results."""
