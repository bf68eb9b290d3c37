"""Transformations that take and return DataFrames."""
