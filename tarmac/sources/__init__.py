"""Readers and writers: Parquet folders, delimited files, JDBC databases and file warehouses."""
