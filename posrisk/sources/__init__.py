"""Input readers: parquet tables and uploaded CSV lines."""
