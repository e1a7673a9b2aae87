"""Last-mile delivery analytics on Spark: cleaning, delivery times, dispatch and staffing."""
