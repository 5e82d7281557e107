"""DataFrame operators: pure functions from DataFrames to a DataFrame, all dates at once."""
