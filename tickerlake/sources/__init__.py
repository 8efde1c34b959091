"""Readers and writers: declared-schema table scans, CSV/JSON/Parquet files, snapshot history."""
