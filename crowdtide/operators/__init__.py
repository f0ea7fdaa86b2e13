"""Storage-agnostic table transformations that take and return DataFrames."""
