"""Jobs: one function per query taking (spark, path) and returning a DataFrame."""
