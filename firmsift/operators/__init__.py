"""DataFrame transformations. Operators take and return DataFrames and do not write output."""
