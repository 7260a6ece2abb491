"""Readers and writers: Parquet input tables, header CSV, JDBC and stored tables."""
