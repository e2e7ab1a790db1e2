"""Table-level jobs: each reads the review tables from a folder and returns
a DataFrame. They are the entry points a scheduler or an analyst calls."""
