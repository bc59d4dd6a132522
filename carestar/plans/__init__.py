"""Jobs and reports: star builds, profiling, data checks and the business analyses."""
