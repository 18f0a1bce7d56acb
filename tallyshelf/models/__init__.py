"""Models that are trained with Spark ML, saved, and reloaded to score new data."""
