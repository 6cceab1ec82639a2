"""Data profiling: table shapes, missing values and distributions."""
