"""Reading and writing lake tables: project tables, CSV dumps, partitioned Parquet."""
