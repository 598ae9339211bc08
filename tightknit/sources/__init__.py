"""Readers and writers for text edge lists, raw Parquet tables and keyed result tables."""
