"""Data quality: table profiling, the data dictionary and health checks for scraped sources."""
