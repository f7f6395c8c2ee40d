"""Change data sources: databases, DataFrames, change feeds and text dumps."""
