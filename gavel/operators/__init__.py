"""Pipeline operators: DataFrames in, DataFrame out, built-in expressions only."""
