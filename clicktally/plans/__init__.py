"""Named jobs: each reads the tables from a folder and returns a DataFrame."""
