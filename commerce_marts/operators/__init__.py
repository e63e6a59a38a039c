"""DataFrame-in, DataFrame-out jobs built from Spark's built-in operators."""
