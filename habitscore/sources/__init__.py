"""Readers and writers for Parquet folders, relational databases and atomically replaced tables."""
