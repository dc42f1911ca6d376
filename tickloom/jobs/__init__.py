"""Batch jobs that take DataFrames, write to the given paths and return a `Report`."""
