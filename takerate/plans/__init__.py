"""Read-only queries. Each takes a SparkSession and the location of the settlement tables."""
