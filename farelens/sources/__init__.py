"""Readers and writers: capture folders and tables, drifting Parquet and CSV files, file listings, and the run-partitioned history store."""
