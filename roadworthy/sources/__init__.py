"""Readers and writers for exports, Parquet folders, the store and its quarantine."""
