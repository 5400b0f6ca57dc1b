"""Jobs over a campaign's stored tables: each takes ``(spark, root)`` and returns a DataFrame."""
