"""Table-agnostic operators that take DataFrames and column names and contain no domain logic."""
