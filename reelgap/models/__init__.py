"""Statistical models of the ratings. All data scans run in Spark; only fixed-size aggregates reach the driver."""
