"""Readers and writers: Parquet tables, typed and inferred CSV, catalog tables, fact exports."""
