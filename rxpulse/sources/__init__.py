"""Readers and writers: Parquet tables, the message lake, the image lake, JDBC."""
