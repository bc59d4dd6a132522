"""Hospital admission analytics on Spark: star schema build, checks, profiling and reports."""
