"""Graph algorithms. Each takes graphs or DataFrames and returns a DataFrame."""
