"""Models that are fitted with Spark and stored as small tables."""
