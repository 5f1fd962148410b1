"""Writing curated rows as partitioned Parquet and reading the output back."""
