"""Business reports over the rental platform's tables, each a function from DataFrames to a DataFrame."""
