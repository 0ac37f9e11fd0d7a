"""Table operators built from the column expressions: DataFrames in, DataFrames out."""
