"""Reports on the sources and stores. Each report takes DataFrames and returns a DataFrame."""
