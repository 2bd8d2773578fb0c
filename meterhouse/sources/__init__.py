"""Readers and writers for source deliveries, month-partitioned Parquet tables, scratch storage and SQL databases."""
