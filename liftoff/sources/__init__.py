"""Readers and writers: Parquet tables, CSV files, catalog tables and JDBC databases."""
