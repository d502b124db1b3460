"""Named queries: each takes (spark, root) and returns a DataFrame."""
