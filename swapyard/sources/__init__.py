"""Readers and writers: Parquet tables, the raw command and request logs, JDBC, JSON export."""
