"""Column expressions that use only Spark built-in functions and also work on streaming DataFrames."""
