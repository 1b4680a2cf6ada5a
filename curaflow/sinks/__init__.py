"""Writers: partitioned Parquet tables, CSV exports and NDJSON files."""
