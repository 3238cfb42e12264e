"""Relational operators of the warehouse: DataFrames in, DataFrames out."""
