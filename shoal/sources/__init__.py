"""Readers and writers: declared-schema Parquet tables, delimited text,
JDBC databases and partitioned exports."""
