"""Read-only reports. Each takes DataFrames and returns a DataFrame."""
