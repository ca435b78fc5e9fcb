"""Reports, grouped by subject. Each takes ``(spark, source)`` and returns a DataFrame without saving it."""
