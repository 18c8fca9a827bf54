"""Data sources: Parquet directories, landing zone files and the paginated HTTP API."""
