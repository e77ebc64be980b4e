"""The jobs: each takes DataFrames (or a table folder) and returns a DataFrame."""
