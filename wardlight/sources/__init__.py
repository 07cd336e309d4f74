"""Data sources and table storage: the paginated API, NDJSON and Parquet."""
