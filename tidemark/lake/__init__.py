"""Storage layer: partitioned Parquet tables, keyed replicas and table maintenance."""
