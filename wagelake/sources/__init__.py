"""Readers and writers: delimited text, Parquet, JDBC databases and catalog tables."""
