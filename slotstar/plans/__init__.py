"""Named queries. Each takes a SparkSession and an input directory and returns a DataFrame without writing tables."""
