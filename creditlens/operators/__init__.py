"""Table-level operators: DataFrames in, DataFrames out, column names as arguments."""
