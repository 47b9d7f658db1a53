"""DataFrame operators. Each takes and returns DataFrames and works on tables;
the row-wise ones also work unchanged on streams."""
