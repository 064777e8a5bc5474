"""Raw source readers and the Parquet lake that stores all derived tables."""
