"""Output sinks: Parquet, JSON and CSV tables, published atomically."""
