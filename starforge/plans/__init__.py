"""Jobs assembled from the operators; each takes (spark, folder) and returns a DataFrame."""
