"""The jobs: each takes DataFrames (or a Deliveries handle) and returns a DataFrame."""
