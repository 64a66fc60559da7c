"""Generic table operators that take and return DataFrames, independent of the marketplace domain."""
