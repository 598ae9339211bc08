"""Graph operators. Each takes DataFrames or a graph and returns a DataFrame."""
