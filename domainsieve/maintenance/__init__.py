"""Source data quality checks and maintenance of persistent tables."""
