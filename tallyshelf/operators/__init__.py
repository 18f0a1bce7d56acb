"""Transformations from input DataFrames to result DataFrames, grouped by subject."""
